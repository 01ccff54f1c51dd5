"""Incremental sector-week totals that support withdrawing entire deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, coalesce, col, isnull, lit, when

from sectorwatch.columns import (
    FEED_WEEK_KEYS,
    RAW_ROW_COLUMNS,
    SECTOR_WEEK_KEYS,
    TOTAL_COLUMNS,
    TOTALS_ROW_COLUMNS,
)
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.weeks import week_key
from sectorwatch.functions.windows import window_by
from sectorwatch.incremental.loads import union_with_stored_rows
from sectorwatch.incremental.sector_totals import (
    to_change_records,
    finalize_totals,
    get_totals_table,
)
from sectorwatch.operators.cleaning import clean_text, has_valid_week, parse_rows
from sectorwatch.operators.joins import fits_broadcast
from sectorwatch.operators.locality import TASK_KEY
from sectorwatch.operators.totals import (
    SECTOR_WEEK_PARTS,
    negate_partials,
    aggregate_partial_totals,
)
from sectorwatch.session import materialize
from sectorwatch.sinks.versioned import VersionedTable

_JOURNAL_COLUMNS = ("delivery_id", *RAW_ROW_COLUMNS, "year_week")


class DeliveryTotalsTable:
    """Persisted totals over all deliveries that have been merged and not withdrawn.

    A journal records the raw rows of each delivery, with a ``sign`` of 1 on merge and -1 on withdrawal.
    A distinct row counts toward the totals while at least one active delivery contains it. The entry that
    adds its first reference or removes its last is flagged as ``decisive``. Only the partial sums of those
    entries are applied to the totals, so all other sector-weeks are left untouched.
    """

    def __init__(self, root: HadoopPath, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.journal = VersionedTable(root / "journal", FEED_WEEK_KEYS, arranged=True)
        self.table = get_totals_table(root / "totals")

    def merge(self, landed_df: DataFrame) -> None:
        """Merge a load of landed lines. Previously merged lines are ignored, even if they were withdrawn."""
        cleaned_df = clean_text(landed_df, self.settings).filter(has_valid_week())
        delivery_rows_df = cleaned_df.withColumn(
            "year_week", week_key(col("week_label"))
        ).select(*_JOURNAL_COLUMNS)
        self._record(delivery_rows_df, 1)
        self._update_totals()

    def withdraw(self, deliveries_df: DataFrame) -> None:
        """Withdraw the deliveries with the given ``delivery_id`` values. Repeating a withdrawal writes nothing."""
        ids_df = deliveries_df.select("delivery_id")
        lookup_df = broadcast(ids_df) if fits_broadcast(ids_df.count()) else ids_df
        matched_df = materialize(
            self.journal.read()
            .join(lookup_df, "delivery_id", "left_semi")
            .select(*_JOURNAL_COLUMNS, "sign")
        )
        if matched_df.select(F.sum("sign")).first()[0]:
            self._record(matched_df.select(*_JOURNAL_COLUMNS), -1)
        self._update_totals()

    def read(self) -> DataFrame:
        """Return a snapshot of the current totals that is unaffected by later writes."""
        return finalize_totals(self.table.current()).select(*TOTALS_ROW_COLUMNS)

    def _record(self, delivery_rows_df: DataFrame, sign: int) -> None:
        """Write journal entries for the given rows that are new or, if ``sign`` is -1, still active."""
        combined_df = union_with_stored_rows(
            delivery_rows_df, self.journal, RAW_ROW_COLUMNS, (*_JOURNAL_COLUMNS, "sign")
        )
        balance = (
            F.sum("sign") if "sign" in combined_df.columns else lit(None).cast("bigint")
        )
        entries_df = combined_df.groupBy(TASK_KEY, *_JOURNAL_COLUMNS).agg(
            bool_or(~col("stored")).alias("given"), balance.alias("balance")
        )
        is_active = coalesce(col("balance") > 0, lit(False))
        should_write = col("given") & (isnull("balance") if sign > 0 else is_active)
        raw_row_window = window_by(
            "cell", *(name for name in RAW_ROW_COLUMNS if name != "cell"), TASK_KEY
        )
        is_first_delivery = col("delivery_id").eqNullSafe(
            F.min(when(should_write, col("delivery_id"))).over(raw_row_window)
        )
        flagged_df = entries_df.withColumn(
            "decisive",
            is_first_delivery
            & ~bool_or(is_active & ~should_write).over(raw_row_window),
        )
        metadata_columns = {
            "sign": lit(sign),
            "load": lit(self.journal.last_load() + 1),
        }
        self.journal.write(
            flagged_df.filter(should_write)
            .select(*_JOURNAL_COLUMNS, "decisive")
            .withColumns(metadata_columns)
        )

    def _update_totals(self) -> None:
        """Apply all pending journal loads to the totals, including any left by an interrupted run."""
        for load_id in range(self.table.last_load() + 1, self.journal.last_load() + 1):
            cells_df = parse_rows(
                self.journal.read(loads=[load_id]).filter("decisive"), self.settings
            )
            partials_df = aggregate_partial_totals(
                cells_df, (*SECTOR_WEEK_PARTS, "sign")
            )
            self.table.write(
                to_change_records(
                    negate_partials(partials_df, col("sign") < 0).drop("sign"), load_id
                ),
                load_id,
            )


def compute_withdrawal_impact(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each sector-week in ``before_df`` with its post-withdrawal totals, ``withdrawn_rows`` and ``outcome``."""
    previous_counts_df = before_df.drop(*TOTAL_COLUMNS).withColumnRenamed(
        "cell_rows", "earlier_rows"
    )
    joined_df = previous_counts_df.join(
        after_df.drop("node", "sector"), list(SECTOR_WEEK_KEYS), "left"
    ).fillna(0, ["cell_rows"])
    withdrawn_rows = col("earlier_rows") - col("cell_rows")
    outcome = (
        when(col("cell_rows") == 0, "deleted")
        .when(withdrawn_rows == 0, "unchanged")
        .otherwise("updated")
    )
    return joined_df.select(
        *TOTALS_ROW_COLUMNS,
        withdrawn_rows.alias("withdrawn_rows"),
        outcome.alias("outcome"),
    )
