"""Stateful aggregations over the status and claim streams.

These accept arbitrarily late data, so they have no watermark and state grows with the key count.
All are sums and maxima, so results do not depend on arrival order or batching, and Spark partially
aggregates hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimdock.functions.dates import to_utc_date
from claimdock.functions.labels import is_kind
from claimdock.layout import RECORD_KINDS, TRAILER, RecordKind
from claimdock.operators.claims import current_claims
from claimdock.operators.flaws import VALIDATION_ERRORS
from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.ledger import LATEST_UPDATE


def _deduplicate_updates(updates: DataFrame) -> DataFrame:
    """Deduplicate updates by `update_id`, regardless of how often or how late they are redelivered.

    Unlike aggregation, streaming deduplication has no map-side combine. Each task therefore
    deduplicates its Arrow batches first, so a heavily duplicated key does not skew the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch["update_id"]), batch["update_id"])
            )

    return updates.mapInArrow(deduplicate_batches, updates.schema).dropDuplicates(
        ["update_id"]
    )


def get_latest_statuses(updates: DataFrame) -> DataFrame:
    """Return the latest status of each ledger row, counting duplicate updates only once."""
    statuses = aggregate(
        _deduplicate_updates(updates),
        ["ledger_id"],
        f"{LATEST_UPDATE} as latest",
        "count(*) as n_updates",
        "count_if(status = 'failed') as n_failures",
    )
    latest_columns = ("latest.status", "latest.event_ts", "latest.update_id")
    return statuses.select("ledger_id", *latest_columns, "n_updates", "n_failures")


def failure_windows(
    updates: DataFrame, window_duration: str = "6 hours", slide_duration: str = "1 hour"
) -> DataFrame:
    """Count loaded and failed files per sliding window, excluding updates with no event time."""
    windows = aggregate(
        _deduplicate_updates(updates.filter("event_ts is not null")),
        [f"window(event_ts, '{window_duration}', '{slide_duration}')"],
        "count(*) as n_updates",
        "count_if(status = 'yes') as n_loaded",
        "count_if(status = 'failed') as n_failed",
    )
    return windows.selectExpr(
        "window.start as window_start",
        "window.end as window_end",
        "* except (window)",
        "try_divide(n_failed, n_loaded + n_failed) as failure_rate",
    )


def load_completion(streams: Mapping[RecordKind, DataFrame]) -> DataFrame:
    """Check whether each load has all its trailers and the detail record count they declare."""
    records = union_all(
        stream.selectExpr(
            "source_file_name",
            "load_date",
            f"'{kind.name}' as kind",
            f"{'transaction_count' if kind == TRAILER else 'bigint(null)'} as promised",
        )
        for kind, stream in streams.items()
    )
    load_counts = aggregate(
        records,
        ["source_file_name", "load_date"],
        *(f"count_if({is_kind(kind)}) as n_{kind.name}" for kind in RECORD_KINDS),
        "coalesce(sum(promised), 0) as declared",
        "count(promised) as n_declaring",
    )
    return load_counts.selectExpr(
        "* except (n_declaring)",
        """n_header > 0 and n_trailer = n_header and n_declaring = n_trailer and n_detail = declared
           as complete""",
    )


def merge_claims(details: DataFrame, table: DataFrame | None) -> DataFrame:
    """Return the current claim and cumulative `n_rows` for each transaction in a details batch."""
    claims = details.filter("transaction_id is not null").selectExpr(
        "*", "1L as n_rows"
    )
    if table is not None:
        affected_ids = claims.select("transaction_id").distinct()
        claims = claims.unionByName(table.join(affected_ids, "transaction_id", "semi"))
    counts = aggregate(claims, ["transaction_id"], "sum(n_rows) as n_rows")
    return current_claims(claims.drop("n_rows")).join(
        counts.hint("shuffle_hash"), "transaction_id"
    )


def merge_reject_rates(
    validation_results: DataFrame, table: DataFrame | None
) -> DataFrame:
    """Return updated counts and reject rates for each file arrival date in a batch."""
    count_exprs = {
        "n_files": "1L",
        "n_failed": "bigint(failure is not null)",
        "n_records": "n_sound + n_rejected",
        **{f"n_{error}": f"n_{error}" for error in VALIDATION_ERRORS},
    }
    batch_counts = validation_results.selectExpr(
        f"{to_utc_date('modified_at')} as day",
        "true as touched",
        *(f"{expr} as {name}" for name, expr in count_exprs.items()),
    )
    daily_counts = aggregate(
        batch_counts if table is None else union_all([batch_counts, table]),
        ["day"],
        *(f"sum({name}) as {name}" for name in count_exprs),
        "bool_or(touched) as touched",
    )
    n_rejected = " + ".join(f"n_{error}" for error in VALIDATION_ERRORS)
    return daily_counts.filter("touched").selectExpr(
        "* except (touched)", f"try_divide({n_rejected}, n_records) as reject_rate"
    )
