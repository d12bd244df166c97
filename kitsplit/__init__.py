"""Split bundle sales into item rows and price them with Spark.

A *batch* is the set of sales for one file date and account. A breakout *run* archives a batch's
bundle sales (*parents*) and replaces each with item rows (*children*). See
`kitsplit.jobs.breakout` for the main job.
"""
