"""Customer tables, built from CRM contact and address data and Finance ratings."""

from tierline.functions.sql import format_in_list
from tierline.operators.quality import Checks, Rule, required
from tierline.plans.dimension import Dimension
from tierline.plans.event_log import EventLog
from tierline.plans.feed import Feed

# Valid customer sales regions.
REGIONS = ("AMER", "EMEA", "APAC")

# Customer value classes, highest first, and the valid credit score range.
VALUE_CLASSES = ("A", "B", "C")
SCORE_RANGE = "BETWEEN 300 AND 850"

CONTACT = ("first_name", "last_name", "email", "phone")
ADDRESS = (
    "address_line1",
    "city",
    "state_province",
    "postal_code",
    "country",
    "region",
)

REQUIRED_FIELD_RULES = (
    required("missing_customer_id", "customer_id"),
    required("missing_or_invalid_updated_at", "updated_at"),
)
VALID_REGION_RULE = Rule(
    "invalid_region", "region", f"(region IN {format_in_list(REGIONS)}) IS NOT TRUE"
)


def _build_checks(attributes: dict[str, str], *rules: Rule) -> Checks:
    types = {"customer_id": "string", **attributes, "updated_at": "timestamp_ntz"}
    return Checks(types, reject=(*REQUIRED_FIELD_RULES, *rules))


CRM = Feed(
    "crm",
    "customers",
    _build_checks(dict.fromkeys(CONTACT + ADDRESS, "string"), VALID_REGION_RULE),
    keys=("customer_id",),
    sequence="updated_at",
    hints={"newsletter": "boolean"},
)
CREDIT_SCORES = Feed(
    "finance",
    "customer_credit_score",
    _build_checks({"credit_score": "int"}),
    keys=("customer_id",),
    sequence="updated_at",
)
ABC_CLASSES = Feed(
    "finance",
    "customer_abc_classification",
    _build_checks({"abc_class": "string"}),
    keys=("customer_id",),
    sequence="updated_at",
)

CUSTOMER_LOG = EventLog(
    "silver_customers.customers",
    "Every change to a customer, with all that was known about them when it was logged.",
    (CRM, CREDIT_SCORES, ABC_CLASSES),
)
DIM_CUSTOMER = Dimension(
    "gold_shared.dim_customer",
    "A version per customer and change of address, credit score or value class.",
    entity="customer",
    log=CUSTOMER_LOG,
    tracked=(*ADDRESS, "credit_score", "abc_class"),
    preferred=(CREDIT_SCORES, ABC_CLASSES),
)

SCORE_LOG = EventLog(
    "silver_customers.credit_scores", "Every credit rating, once.", (CREDIT_SCORES,)
)
SCORE_HISTORY = Dimension(
    "gold_shared.credit_score_history",
    "A version per customer and change of credit score, from its real time on.",
    entity="score",
    log=SCORE_LOG,
    tracked=("credit_score",),
    seeded=False,
)
