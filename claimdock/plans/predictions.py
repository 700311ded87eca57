"""Jobs that train a model, save it in `out_dir`, and apply it to training and held-out rows."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions.dates import timestamp_literal
from claimdock.functions.labels import is_kind
from claimdock.layout import DETAIL
from claimdock.models import field_types, rejects, volumes
from claimdock.operators.claims import current_claims
from claimdock.operators.feeds import parse_feed_records, pack_layouts
from claimdock.operators.fields import explode_fields
from claimdock.operators.flaws import filter_aligned_records
from claimdock.operators.grouping import aggregate
from claimdock.plans.inputs import read_valid_layouts, feed_files
from claimdock.scratch import stage
from claimdock.sinks.folders import resolve_output_folder, publish
from claimdock.sources.tables import read_table

_HOLD_OUT_EVERY = 5


def field_type_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a decision tree that predicts a detail field's type from its width and contents.

    The fields of every fifth layout are `held_out`, so `predicted_type` can be evaluated against
    `true_type` on unseen layouts.
    """
    files = feed_files(spark, data_dir)
    records = parse_feed_records(
        files, pack_layouts(read_valid_layouts(spark, data_dir))
    ).filter(is_kind(DETAIL))
    field_values = explode_fields(
        filter_aligned_records(records, "record_length"), None, "layout_id"
    ).selectExpr(
        "*",
        f"layout_id % {_HOLD_OUT_EVERY} = 0 as held_out",
        "target_type as true_type",
    )
    features = stage(
        field_types.profile_fields(
            field_values, "layout_id", "ord", "held_out", "true_type"
        )
    )
    model = field_types.train(features.filter("not held_out"))
    model.save(f"{resolve_output_folder(spark, out_dir)}/field_type_model")
    return field_types.predict(model, features)


def claim_reject_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the rejection probability of each paid or rejected claim to surface unusual outcomes.

    Every fifth transaction is `held_out` from training for evaluation.
    """
    latest_claims = current_claims(read_table(spark, data_dir, "claim_details"))
    labeled_claims = latest_claims.filter(
        "transaction_status in ('P', 'R')"
    ).selectExpr(
        "transaction_id",
        f"transaction_id % {_HOLD_OUT_EVERY} = 0 as held_out",
        "transaction_status = 'R' as rejected",
        *rejects.PREDICTORS,
    )
    claims = stage(labeled_claims)
    read_published = publish(
        spark, out_dir, claim_reject_model=rejects.train(claims.filter("not held_out"))
    )
    return rejects.score(read_published("claim_reject_model"), claims)


def file_volume_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    learn_before: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Flag loads whose row count is over 4x or under 1/4 of their processor's baseline.

    Such loads are likely truncated or duplicated. The baseline is trained on loads before
    `learn_before`; the remaining loads are `held_out`.
    """
    details = read_table(spark, data_dir, "claim_details").filter(
        "load_date is not null"
    )
    loads = stage(
        aggregate(
            details,
            [
                "source_file_name",
                "load_date",
                f"load_date >= {timestamp_literal(learn_before)} as held_out",
            ],
            "min(processor_number) as processor_number",
            "count(*) as n_details",
        )
    )
    read_published = publish(
        spark, out_dir, file_volume_model=volumes.train(loads.filter("not held_out"))
    )
    return volumes.predict(read_published("file_volume_model"), loads)
