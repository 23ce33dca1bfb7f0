"""Run a batch of named Spark SQL statements against the five core tables."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit

from tillroll.functions.money import to_amount
from tillroll.model import AMOUNT, CORE_TABLES, DEFAULT_AS_OF, Table
from tillroll.operators.pairs import PairCounter
from tillroll.plans import sales
from tillroll.session import apply_defaults, run_concurrently, tune_partitions_for
from tillroll.sources.parquet import write_table
from tillroll.sources.scratch import materialize, scratch_path, short_lived_scratch
from tillroll.sources.shop import Shop, Source, open_shop

log = logging.getLogger(__name__)

# Standard reports in their default order, each mapped to the column summed as its control total.
STANDARD_MEASURES = {
    "top_customers_by_spend": "total_spend",
    "monthly_category_revenue": "revenue",
    "product_pairs": "times_bought_together",
    "top_rated_products": "avg_rating",
    "cohort_repeat_rate": "repeat_customers",
    "order_total_mismatches": "difference",
    "product_return_rate": "return_rate_pct",
    "aov_by_segment": "total_revenue",
    "category_yoy_growth": "yoy_growth_pct",
    "top_orders_detail": "order_total",
}

# Views for logic that would need a self-join in plain SQL, which skews on very large orders.
# ``top_product_pairs`` contains every co-occurring pair, so each statement can apply its own limit.
DERIVED_VIEWS: Mapping[str, Callable[[Shop], DataFrame]] = {
    "top_product_pairs": lambda shop: (
        PairCounter(sales.baskets(shop), min_baskets=1)
        .frequent_pairs()
        .toDF("product1_id", "product2_id", "together")
        .orderBy(desc("together"), "product1_id", "product2_id")
    ),
}

_OUTCOME_SCHEMA = f"report_name string, run_order int, status string, row_count bigint, measure_total {AMOUNT}, error string"


@dataclass(frozen=True)
class Statement:
    """A named SQL query with values for its ``:name`` parameters and an optional ``measure`` column to sum."""

    name: str
    sql: str
    measure: str | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", self.name):
            raise ValueError(
                f"A statement's name becomes a folder name, which {self.name!r} cannot be"
            )

    def mentions(self, table_name: str) -> bool:
        return re.search(rf"\b{table_name}\b", self.sql, re.IGNORECASE) is not None

    @classmethod
    def from_file(cls, path: Path, measure: str | None = None) -> Statement:
        """Load a single statement from a ``.sql`` file, using the file stem as its name."""
        return cls(path.stem, path.read_text(encoding="utf-8"), measure)


def standard_statements() -> list[Statement]:
    """Load the ten standard reports as Spark SQL statements, a starting point for custom reports."""
    statements_dir = Path(__file__).with_name("statements")
    return [
        Statement.from_file(statements_dir / f"{name}.sql", measure)
        for name, measure in STANDARD_MEASURES.items()
    ]


def sql_report_batch(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    statements: Sequence[Statement] | None = None,
    as_of: date = DEFAULT_AS_OF,
    k: int = 10,
) -> DataFrame:
    """Run the statements (the standard reports by default) and return a status row for each.

    Statements can query the five deduplicated core tables and the ``DERIVED_VIEWS`` by name. ``:as_of`` and
    ``:k`` are bound to the values passed here unless a statement overrides them. Each full result overwrites
    ``<out_dir>/<name>``. An analysis or execution failure is recorded, preserves the previous output and
    does not stop other statements. Statements run concurrently and must not depend on each other.
    """
    statements = standard_statements() if statements is None else statements
    if len({statement.name for statement in statements}) < len(statements):
        raise ValueError("Each statement needs a name of its own")
    out_dir = out_dir or scratch_path(spark, "sql-reports")
    session = _create_isolated_session(spark)

    def run_statement(statement: Statement, shop: Shop) -> tuple:
        try:
            for view_name, build_view in DERIVED_VIEWS.items():
                if statement.mentions(view_name):
                    build_view(shop).createOrReplaceTempView(view_name)
            df = session.sql(
                statement.sql, {"as_of": as_of, "k": k, **statement.parameters}
            )
            result = write_table(df, f"{out_dir}/{statement.name}")
            return (
                "ok",
                *result.agg(
                    count("*"), to_amount(F.sum(statement.measure or lit(0)))
                ).first(),
                None,
            )
        except (PySparkException, Py4JJavaError) as error:
            message = (
                str(getattr(error, "java_exception", error)).strip().partition("\n")[0]
                or type(error).__name__
            )
            log.warning("Statement %s failed: %s", statement.name, message)
            return "failed", None, None, message

    with short_lived_scratch(spark):
        views = _register_views(open_shop(spark, source), session, statements)
        outcomes = zip(
            statements,
            run_concurrently(
                spark, lambda stmt: run_statement(stmt, views), statements
            ),
        )
    rows = [
        (statement.name, run_order, *outcome)
        for run_order, (statement, outcome) in enumerate(outcomes, 1)
    ]
    return spark.createDataFrame(rows, _OUTCOME_SCHEMA)


def _create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration whose temp views don't overwrite the caller's."""
    session = spark.newSession()
    for key, value in apply_defaults(spark).conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def _register_views(
    shop: Shop, session: SparkSession, statements: Sequence[Statement]
) -> Shop:
    """Register the core tables as temp views. A table read by several statements is deduplicated only once."""

    def register_view(table: Table) -> None:
        df = shop.unique(table.name)
        reader_count = sum(statement.mentions(table.name) for statement in statements)
        if shop.has_copies and table.redelivered and reader_count > 1:
            df = materialize(df)
        # Use a global temp view to share the query plan across sessions.
        global_view_name = f"tillroll_{uuid.uuid4().hex}"
        df.createGlobalTempView(global_view_name)
        session_df = session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{global_view_name}"
        )
        tune_partitions_for(session_df).createTempView(table.name)
        session.catalog.dropGlobalTempView(global_view_name)

    run_concurrently(session, register_view, CORE_TABLES)
    return Shop(session.table, has_copies=False)
