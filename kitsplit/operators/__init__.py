"""Domain-independent relational operators that stay parallel under data skew."""
