"""Company profile history and issuer grouping across listings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterlight.market import INSTRUMENT_KEY
from quarterlight.operators.components import connected_components
from quarterlight.operators.joins import with_group_aggregates
from quarterlight.operators.ordering import with_row_numbers
from quarterlight.sources.workspace import materialize_checkpoint

TRACKED_FIELDS = ["company_name", "sector", "industry", "ceo"]
REGISTRY_ID_COLUMNS = ["cik", "cusip", "isin"]


def build_profile_history(
    raw_profiles: DataFrame, source_files: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive loads with the same name, sector, industry and CEO.

    The number of loads per instrument is unbounded, so rows are numbered across tasks and adjacent rows are matched
    with a self-join on the row number instead of a window partitioned by instrument.
    """
    profiles = raw_profiles.select(
        *INSTRUMENT_KEY,
        "raw_profile_id",
        "source_file_id",
        F.struct(*TRACKED_FIELDS).alias("tracked"),
    )
    loads = with_row_numbers(
        profiles, INSTRUMENT_KEY, ["raw_profile_id"], "load_no", "loads"
    )
    previous_loads = loads.selectExpr(
        *INSTRUMENT_KEY, "load_no + 1 AS load_no", "tracked AS before"
    )
    version_starts = (
        loads.join(previous_loads, [*INSTRUMENT_KEY, "load_no"], "left")
        .filter("NOT (tracked <=> before)")
        .join(
            source_files.selectExpr("source_file_id", "loaded_at AS valid_from"),
            "source_file_id",
            "left",
        )
        .drop("before", "source_file_id")
    )
    versions = with_row_numbers(
        materialize_checkpoint(version_starts),
        INSTRUMENT_KEY,
        ["load_no"],
        "version_no",
        "versions",
    )
    next_versions = versions.selectExpr(
        *INSTRUMENT_KEY,
        "version_no - 1 AS version_no",
        "valid_from AS valid_to",
        "load_no AS next_start",
    )
    return versions.join(
        next_versions, [*INSTRUMENT_KEY, "version_no"], "left"
    ).selectExpr(
        *INSTRUMENT_KEY,
        "int(version_no) AS version_no",
        "raw_profile_id",
        "tracked.*",
        "valid_from",
        "valid_to",
        "version_no = versions AS is_current",
        "coalesce(next_start, loads + 1) - load_no AS row_count",
    )


def build_issuer_groups(instruments: DataFrame) -> DataFrame:
    """Group instruments transitively connected by shared registry IDs, labeling each group with its smallest key.

    Placeholder IDs (no digit from 1 to 9) are ignored. Each instrument is linked only to the smallest instrument key
    with the same ID, so the edge count for a widely shared ID grows linearly rather than quadratically.
    """
    nodes = materialize_checkpoint(
        instruments.select(
            F.struct(*INSTRUMENT_KEY).alias("node"), *REGISTRY_ID_COLUMNS
        )
    )
    registry_ids = nodes.unpivot(
        "node", REGISTRY_ID_COLUMNS, "registry", "number"
    ).filter("number RLIKE '[1-9]'")
    edges = with_group_aggregates(
        registry_ids, ["registry", "number"], F.min("node").alias("b")
    ).selectExpr("node AS a", "b")
    components = nodes.join(connected_components(edges), "node", "left").selectExpr(
        "node", "coalesce(root, node) AS root"
    )
    return with_group_aggregates(
        materialize_checkpoint(components), ["root"], F.count("*").alias("group_size")
    ).selectExpr(
        "node.*",
        "root.exchange_code AS group_exchange_code",
        "root.ticker AS group_ticker",
        "group_size",
    )
