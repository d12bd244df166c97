"""Table definitions for sales, the catalogue, the archive and their input feeds."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()

# Maximum string length allowed in the catalogue and the archive.
MAX_TEXT_LENGTH = 255

# Column defaults: the placeholder for a missing account, the write timestamp and the current user.
NO_ACCOUNT = "N/A"
NOW = "now"
USER = "user"


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and write settings.

    `partition_by` is the date or integer column that the stored table is partitioned by.
    `identity` is the identity column, whose new values must exceed its high-water mark.
    `defaults` maps columns that a writer may omit to their defaults.
    """

    name: str
    schema: StructType
    partition_by: str | None = None
    identity: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)

    def named(self, name: str) -> "Table":
        """Return a copy of this definition with a different name."""
        return replace(self, name=name)

    def plus(self, **column_types: DataType) -> "Table":
        """Return a copy of this definition with the given columns appended."""
        return replace(
            self, schema=StructType([*self.schema, *columns(**column_types)])
        )


# Schema of a line in an incoming sales file, in file order.
SALES_LINE = columns(
    day=TIME,
    adjustment=TEXT,
    cancelled=TEXT,
    financial_status=TEXT,
    fulfillment_status=TEXT,
    order_id=TEXT,
    order_name=TEXT,
    sale_kind=TEXT,
    sale_line_type=TEXT,
    billing_city=TEXT,
    billing_company=TEXT,
    billing_region=TEXT,
    billing_country=TEXT,
    product_id=TEXT,
    product_price=DOUBLE,
    product_title=TEXT,
    product_type=TEXT,
    product_vendor=TEXT,
    variant_id=TEXT,
    variant_sku=TEXT,
    variant_title=TEXT,
    shipping_city=TEXT,
    shipping_region=TEXT,
    shipping_country=TEXT,
    referrer_host=TEXT,
    referrer_name=TEXT,
    referrer_path=TEXT,
    referrer_source=TEXT,
    referrer_url=TEXT,
    total_sales=DOUBLE,
    discounts=DOUBLE,
    gross_sales=DOUBLE,
    net_sales=DOUBLE,
    orders=INT,
    returns=DOUBLE,
    shipping=DOUBLE,
    taxes=DOUBLE,
    net_quantity=INT,
    ordered_item_quantity=INT,
    returned_item_quantity=INT,
)

_SALES_KEYS = columns(recordseq=BIGINT, filedate=DATE, accountname=TEXT)
_SALES_BACK_OFFICE = columns(
    fix_upc=TEXT,
    distributorid=BIGINT,
    createdate=TIME,
    createuser=TEXT,
    jobnumber=BIGINT,
    formattypeid=BIGINT,
    countryid=BIGINT,
    albumid=BIGINT,
    new_variant_sku=TEXT,
)

SALES = Table(
    "storefront_sales",
    StructType([*_SALES_KEYS, *SALES_LINE, *_SALES_BACK_OFFICE]),
    partition_by="filedate",
    identity="recordseq",
    defaults={"createdate": NOW, "createuser": USER},
)

# Sales from a second distributor, with an independent key space.
PARTNER_SALES = SALES.named("partner_sales")

# In a warehouse, child rows reference their parent sale. The column is null on all other rows.
STORED_SALES = SALES.plus(source_recordseq=BIGINT)

BUNDLES = Table(
    "bundle",
    columns(
        bundle_id=BIGINT,
        bundle_upc=TEXT,
        bundle_variant=TEXT,
        bundle_size=TEXT,
        bundle_name=TEXT,
        bundle_dist_id=BIGINT,
        bundle_price=DOUBLE,
    ),
    identity="bundle_id",
)

ITEMS = Table(
    "bundle_item",
    columns(
        bundle_item_id=BIGINT,
        bundle_item_upc=TEXT,
        bundle_item_name=TEXT,
        bundle_id=BIGINT,
        bundle_item_price=DOUBLE,
    ),
    identity="bundle_item_id",
)

LISTINGS = Table(
    "bundle_distributor",
    columns(
        bundle_dist_id=BIGINT,
        bundle_id=BIGINT,
        bundle_dist_name=TEXT,
        bundle_dist_acct=TEXT,
    ),
    defaults={"bundle_dist_acct": NO_ACCOUNT},
)

ARCHIVE = Table(
    "bundle_archive",
    columns(
        recordseq=BIGINT,
        distributorid=BIGINT,
        formattypeid=BIGINT,
        filedate=DATE,
        product_id=TEXT,
        variant_id=TEXT,
        variant_type=TEXT,
        description=TEXT,
        amount=DecimalType(18, 4),
        amountusd=DecimalType(18, 4),
        quantity=INT,
        accountname=TEXT,
        createdate=TIME,
        createuser=TEXT,
    ),
    partition_by="filedate",
    defaults={"accountname": NO_ACCOUNT, "createdate": NOW, "createuser": USER},
)

CATALOGUE_TABLES = (BUNDLES, ITEMS, LISTINGS)

ENTRIES = Table(
    "catalogue_entry",
    columns(
        entry_id=BIGINT,
        effective_at=TIME,
        entry_kind=TEXT,
        bundle_upc=TEXT,
        bundle_variant=TEXT,
        bundle_size=TEXT,
        bundle_name=TEXT,
        bundle_dist_id=BIGINT,
        bundle_price=DOUBLE,
        bundle_dist_name=TEXT,
        bundle_dist_acct=TEXT,
        acct_omitted=BooleanType(),
        components=ArrayType(columns(item_upc=TEXT, item_name=TEXT, item_price=DOUBLE)),
    ),
)

EXPORT_LINES = Table(
    "sales_export",
    columns(
        file_name=TEXT,
        line_no=BIGINT,
        filedate=DATE,
        accountname=TEXT,
        received_at=TIME,
        raw_line=TEXT,
    ),
)

REQUESTS = Table(
    "run_request",
    columns(
        request_id=BIGINT,
        requested_at=TIME,
        requested_by=TEXT,
        filedate=DATE,
        accountname=TEXT,
        distributorid=BIGINT,
        formattypeid=BIGINT,
    ),
)
