"""Business domains and the jobs that keep their tables up to date.

* :func:`load_source` runs on file arrival and ingests a single source system.
* :func:`update` incrementally processes new Bronze rows through Silver and Gold.
* :func:`catch_up` combines ingestion and update, and keeps every table's catalog view in sync.
* :func:`refresh` ingests files and rebuilds Silver and Gold, for backfills and recovery.

A stage starts only after its upstream stages have succeeded.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from tierline.jobs.facts import refresh_order_fact, refresh_stock_snapshot
from tierline.lakehouse import Lakehouse
from tierline.plans.current_state import CurrentState
from tierline.plans.customers import DIM_CUSTOMER
from tierline.plans.dimension import Dimension
from tierline.plans.feed import Feed
from tierline.plans.inventory import STOCK, STOCK_SNAPSHOT
from tierline.plans.products import DIM_PRODUCT
from tierline.plans.sales import CURRENT_ORDERS, FACT_ORDERS
from tierline.session import run_concurrently
from tierline.sources.tables import TableSpec
from tierline.streaming.bronze import load_files
from tierline.streaming.gold import update_dimension
from tierline.streaming.silver import log_events, record_findings, update_current_state


@dataclass(frozen=True, eq=False)
class Domain:
    """A group of feeds with a Silver flow per feed and a single Gold step.

    ``needs`` lists the upstream domains whose Gold tables that step also reads.
    """

    name: str
    feeds: tuple[Feed, ...]
    silver_flow: Callable[[Lakehouse, Feed], None]
    silver_tables: tuple[TableSpec, ...]
    gold_step: Callable[[Lakehouse], None]
    gold_table: TableSpec
    needs: tuple["Domain", ...] = ()

    @property
    def derived_tables(self) -> list[TableSpec]:
        """The tables that can be rebuilt from Bronze, in dependency order."""
        return [
            *(f.findings_table for f in self.feeds),
            *self.silver_tables,
            self.gold_table,
        ]

    @property
    def tables(self) -> list[TableSpec]:
        """The domain's tables in all layers."""
        return [*(feed.bronze for feed in self.feeds), *self.derived_tables]


def build_dimension_domain(name: str, dimension: Dimension) -> Domain:
    """Build a domain that appends its feeds to an event log and derives a dimension from it."""
    return Domain(
        name,
        dimension.log.feeds,
        silver_flow=lambda lakehouse, feed: log_events(lakehouse, dimension.log, feed),
        silver_tables=(dimension.log.table,),
        gold_step=partial(update_dimension, dimension=dimension),
        gold_table=dimension.table,
    )


def build_fact_domain(
    name: str,
    states: Sequence[CurrentState],
    gold_step: Callable[[Lakehouse], None],
    gold_table: TableSpec,
    dependencies: tuple[Domain, ...] = (),
) -> Domain:
    """Build a domain that merges its feeds into current-state tables and derives a fact table."""
    state_by_feed = {state.feed: state for state in states}
    return Domain(
        name,
        tuple(state_by_feed),
        silver_flow=lambda lakehouse, feed: update_current_state(
            lakehouse, state_by_feed[feed]
        ),
        silver_tables=tuple(state.table for state in states),
        gold_step=gold_step,
        gold_table=gold_table,
        needs=dependencies,
    )


CUSTOMERS = build_dimension_domain("customers", DIM_CUSTOMER)
PRODUCTS = build_dimension_domain("products", DIM_PRODUCT)
OPERATIONS = build_fact_domain(
    "operations", [STOCK], refresh_stock_snapshot, STOCK_SNAPSHOT
)
SALES = build_fact_domain(
    "sales",
    [*CURRENT_ORDERS.values()],
    refresh_order_fact,
    FACT_ORDERS,
    (CUSTOMERS, PRODUCTS),
)

DOMAINS = (CUSTOMERS, PRODUCTS, OPERATIONS, SALES)
FEEDS = tuple(feed for domain in DOMAINS for feed in domain.feeds)


def load_feeds(lakehouse: Lakehouse, feeds: Sequence[Feed]) -> None:
    """Load each feed's new files into Bronze."""
    run_concurrently(
        lakehouse.spark, [partial(load_files, lakehouse, feed) for feed in feeds]
    )


def get_source_feeds(source: str) -> list[Feed]:
    """Return the feeds delivered by a source system."""
    feeds = [feed for feed in FEEDS if feed.source == source]
    if not feeds:
        raise ValueError(f"source {source!r} delivers no feed")
    return feeds


def load_source(lakehouse: Lakehouse, source: str) -> None:
    """Load new files for all entities of a source system."""
    load_feeds(lakehouse, get_source_feeds(source))


def update_findings(lakehouse: Lakehouse, feeds: Sequence[Feed]) -> None:
    """Validate the feeds' new Bronze rows, writing only to the findings tables."""
    run_concurrently(
        lakehouse.spark, [partial(record_findings, lakehouse, feed) for feed in feeds]
    )


def update_accepted(lakehouse: Lakehouse, domain: Domain) -> None:
    """Load a domain's new accepted Bronze rows into Silver. Findings track progress separately."""
    run_concurrently(
        lakehouse.spark,
        [partial(domain.silver_flow, lakehouse, f) for f in domain.feeds],
    )
    for log_spec in (spec for spec in domain.silver_tables if not spec.keys):
        lakehouse.appended(log_spec).declare_whole()


def update_silver(lakehouse: Lakehouse, domain: Domain) -> None:
    """Process a domain's new Bronze rows into its Silver and findings tables."""
    run_concurrently(
        lakehouse.spark,
        [
            partial(update_accepted, lakehouse, domain),
            partial(update_findings, lakehouse, domain.feeds),
        ],
    )


def update(lakehouse: Lakehouse, *domains: Domain) -> None:
    """Run Silver and then Gold for each domain. Without new Bronze rows, nothing is written."""
    _run_domains_to_gold(lakehouse, domains, update_silver)


def catch_up(lakehouse: Lakehouse, *domains: Domain) -> None:
    """Process each domain's new files through to Gold and register its tables as catalog views."""

    def load_into_silver(lakehouse: Lakehouse, domain: Domain) -> None:
        load_feeds(lakehouse, domain.feeds)
        update_silver(lakehouse, domain)

    lakehouse.keep_names()
    _run_domains_to_gold(lakehouse, domains, load_into_silver)


def start_over(lakehouse: Lakehouse, domain: Domain) -> None:
    """Reset a domain so the next update rebuilds it from Bronze. Its tables remain readable."""
    for spec in reversed(domain.derived_tables):
        lakehouse.table(spec).start_over()


def refresh(lakehouse: Lakehouse, *domains: Domain) -> None:
    """Load each domain's pending files, then rebuild its Silver and Gold tables and their seeds."""

    def reload_silver(lakehouse: Lakehouse, domain: Domain) -> None:
        load_feeds(lakehouse, domain.feeds)
        start_over(lakehouse, domain)
        update_silver(lakehouse, domain)

    _run_domains_to_gold(lakehouse, domains, reload_silver)


def _run_domains_to_gold(
    lakehouse: Lakehouse,
    domains: Sequence[Domain],
    silver_step: Callable[[Lakehouse, Domain], None],
) -> None:
    """Run the domains concurrently, deferring Gold steps that depend on other domains."""

    def run_domain(domain: Domain) -> None:
        silver_step(lakehouse, domain)
        if not domain.needs:
            domain.gold_step(lakehouse)

    run_concurrently(
        lakehouse.spark, [partial(run_domain, domain) for domain in domains]
    )
    for domain in domains:
        if domain.needs:
            domain.gold_step(lakehouse)
    # A previous run may have stopped after committing a table but before updating its view.
    lakehouse.point_names(spec for domain in domains for spec in domain.tables)
