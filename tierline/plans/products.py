"""Products: names and categories come from master data, prices from Product Management.

Price lists have no event timestamp, so both feeds are ordered by file modification time.
"""

from tierline.operators.quality import Checks, required
from tierline.plans.dimension import Dimension
from tierline.plans.event_log import EventLog
from tierline.plans.feed import Feed

REQUIRED_FIELD_RULES = (required("missing_product_id", "product_id"),)

MASTER_COLUMNS = ("product_id", "product_name", "category", "subcategory", "updated_at")

MASTER = Feed(
    "mdm",
    "products",
    Checks(dict.fromkeys(MASTER_COLUMNS, "string"), reject=REQUIRED_FIELD_RULES),
    keys=("product_id",),
    sequence="_source_file_modified_at",
    hints={"tags": "array<string>"},
    bronze_only=("updated_at",),
)
PRICES = Feed(
    "prodman",
    "product_pricing",
    Checks(
        {"product_id": "string", "reference_price": "double"},
        reject=REQUIRED_FIELD_RULES,
    ),
    keys=("product_id",),
    sequence="_source_file_modified_at",
)

PRODUCT_LOG = EventLog(
    "silver_products.products",
    "Every change to a product, with all that was known about it when it was logged.",
    (MASTER, PRICES),
)
DIM_PRODUCT = Dimension(
    "gold_shared.dim_product",
    "A version per product and change of reference price.",
    entity="product",
    log=PRODUCT_LOG,
    tracked=("reference_price",),
    preferred=(PRICES,),
)

PRICE_LOG = EventLog("silver_products.prices", "Every listed price, once.", (PRICES,))
PRICE_HISTORY = Dimension(
    "gold_shared.price_history",
    "A version per product and change of reference price, from its real time on.",
    entity="price",
    log=PRICE_LOG,
    tracked=("reference_price",),
    seeded=False,
)
