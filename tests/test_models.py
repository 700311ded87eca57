"""Test model and inference accuracy on holdout data, and robustness to minimal training data."""

import bisect
import math
import random
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.ml.classification import DecisionTreeClassificationModel

from claimdock.layout import DETAIL, FIELD_TYPES, HEADER, RECORD_KINDS, TRAILER
from claimdock.models.matching import MIN_FIT, match_layouts
from claimdock.models.rejects import COVERAGE_FLAGS
from claimdock.operators.feeds import pack_layouts
from claimdock.plans import layouts, predictions, sql
from claimdock.plans.inputs import read_valid_layouts
from claimdock.sources.tables import read_table
from tests import by_hand, made_up
from tests.compare import assert_rows_equal, to_dicts, run_sql, to_tuples

MODELS = ("field_type_model", "claim_reject_model", "file_volume_model")


@pytest.fixture(scope="module")
def learnt(on_large_sample):
    on_large_sample.start(*MODELS, "layout_boundary_inference", "layout_compile")
    return on_large_sample


def split(rows):
    return [row for row in rows if not row["held_out"]], [
        row for row in rows if row["held_out"]
    ]


def area_under_curve(rows, score_fn):
    paid = sorted(score_fn(row) for row in rows if not row["rejected"])
    rejected = [score_fn(row) for row in rows if row["rejected"]]
    rank_sum = sum(
        bisect.bisect_left(paid, s) + bisect.bisect_right(paid, s) for s in rejected
    )
    return rank_sum / (2 * len(paid) * len(rejected))


def test_field_type_model_beats_majority_class_baseline(learnt):
    _, holdout = split(to_dicts(learnt.result("field_type_model")))
    accuracy = statistics.mean(
        row["predicted_type"] == row["true_type"] for row in holdout
    )
    baseline_accuracy = max(
        Counter(row["true_type"] for row in holdout).values()
    ) / len(holdout)
    assert len(holdout) > 500
    assert accuracy > baseline_accuracy + 0.25
    model_path = learnt.out_dir("field_type_model") / "field_type_model"
    assert DecisionTreeClassificationModel.load(str(model_path)).depth > 1


def test_reject_model_auc_is_comparable_to_coverage_flag_baseline(learnt):
    details = pq.read_table(
        learnt.data_dir / "claim_details.parquet",
        columns=["transaction_id", "load_date", "record_id", *COVERAGE_FLAGS],
    ).sort_by(
        [("load_date", "ascending"), ("record_id", "ascending")],
        null_placement="at_start",
    )
    flags = {row[0]: row[3:] for row in to_tuples(details)}
    training, holdout = split(to_dicts(learnt.result("claim_reject_model")))
    labels_by_flags = defaultdict(list)
    for row in training:
        labels_by_flags[flags[row["transaction_id"]]].append(row["rejected"])
    rates = {key: statistics.mean(labels) for key, labels in labels_by_flags.items()}
    prior = statistics.mean(row["rejected"] for row in training)
    baseline_auc = area_under_curve(
        holdout, lambda r: rates.get(flags[r["transaction_id"]], prior)
    )
    assert area_under_curve(holdout, lambda row: row["score"]) > baseline_auc - 0.02
    assert statistics.mean(row["score"] for row in training) == pytest.approx(
        prior, abs=0.005
    )


def test_volume_model_error_is_comparable_to_processor_median_baseline(learnt):
    training, holdout = split(to_dicts(learnt.result("file_volume_model")))
    sizes = defaultdict(list)
    for row in training:
        sizes[row["processor_number"]].append(row["n_details"])
    all_sizes = [row["n_details"] for row in training]

    def mean_abs_log_error(predict):
        return statistics.mean(
            abs(math.log(row["n_details"] / predict(row))) for row in holdout
        )

    baseline_error = mean_abs_log_error(
        lambda row: statistics.median(sizes.get(row["processor_number"], all_sizes))
    )
    assert mean_abs_log_error(lambda row: row["expected"]) < 1.05 * baseline_error
    for row in holdout:
        assert row["unusual"] == (not 1 / 4 <= row["n_details"] / row["expected"] <= 4)


def field_starts(rows):
    return {
        (row["layout_id"], row["sheet"], row["start_pos"])
        for row in rows
        if row["start_pos"]
    }


def test_boundary_inference_precision_and_recall(learnt):
    proposals = to_dicts(learnt.result("layout_boundary_inference"))
    supported_proposals = [row for row in proposals if row["n_records"] >= 10]
    sheets = {(row["layout_id"], row["sheet"]) for row in supported_proposals}
    compiled_starts = field_starts(to_dicts(learnt.result("layout_compile")))
    true_starts = {start for start in compiled_starts if start[:2] in sheets}
    inferred_starts = field_starts(supported_proposals)
    assert len(inferred_starts & true_starts) / len(inferred_starts) > 0.9
    assert len(inferred_starts & true_starts) / len(true_starts) > 0.8


def test_matches_files_to_layouts_by_content_only(spark, samples):
    data_dir = str(samples / "sf0.1")
    layouts_df = pack_layouts(read_valid_layouts(spark, data_dir))
    files_df = read_table(spark, data_dir, "feed_files").join(
        layouts_df, "layout_id", "semi"
    )
    unnamed_df = files_df.filter("file_text != ''").selectExpr(
        "* except (file_name)", "'' as file_name"
    )
    schemas = {
        row["layout_id"]: [
            [(field["width"], field["target_type"]) for field in row[fields_col]]
            for fields_col in ("headers", "details", "trailers")
        ]
        for row in to_dicts(layouts_df)
    }
    matches = to_dicts(match_layouts(unnamed_df, layouts_df))
    correct = [
        schemas.get(row["layout_id"]) == schemas[row["given_layout_id"]]
        for row in matches
    ]
    assert statistics.mean(correct) > 0.97


def make_catalogue_tables(specs):
    """Build catalogue tables and compiled layouts from (record length, detail fields) specs."""
    tables = {"layout_configs": [], "layout_fields": []}
    compiled = {}
    for i, (length, details) in specs.items():
        header_trailer_specs = dict.fromkeys(
            [HEADER, TRAILER], f"code:1:i sender:10 filler:{length - 11}"
        )
        sheets = header_trailer_specs | {DETAIL: f"code:1:i {details} sender:10"}
        compiled[i], rows = made_up.parse_layout(sheets, length)
        config = {
            "layout_id": i,
            "feed_name": "f",
            "version_no": i,
            "record_length": length,
        }
        tables["layout_configs"].append(config)
        tables["layout_fields"] += [row | {"layout_id": i} for row in rows]
    return tables, compiled


def reference_layout_score(text, layout):
    """Return `(fit, evidence)`. Fields must contain only digits, lowercase letters and spaces."""
    checks = []
    for parsed in by_hand.reference_records(text.encode(), layout.record_length):
        kind = next((kind for kind in RECORD_KINDS if kind.name == parsed.kind), None)
        if kind is None or len(parsed.record) < layout.record_length:
            continue
        for field in layout.fields_of(kind)[1:]:
            value = parsed.record[field.start_pos - 1 :][: field.width]
            if value.strip():
                is_valid_text = value[0] != " " and "  " not in value.strip()
                well_formed = (
                    value.lstrip().isdigit() if field.is_number else is_valid_text
                )
                checks.append((well_formed, len(value.replace(" ", ""))))
    fit = statistics.mean(is_valid for is_valid, _ in checks) if checks else 0
    return fit, sum(size if is_valid else -4 * size for is_valid, size in checks)


def test_layout_match_agrees_with_brute_force(spark, tmp_path):
    rng, specs, texts = random.Random(0), {}, []
    for i in range(40):
        fields = [(rng.randint(3, 6), rng.random() < 0.5) for _ in range(5)]
        spec = " ".join(
            f"{'abcde'[n]}:{w}{':i' * is_numeric}"
            for n, (w, is_numeric) in enumerate(fields)
        )
        length = 1 + sum(width for width, _ in fields)
        specs[i] = specs[i + 100] = (length, spec)
        records = ["0sender".ljust(length)]
        for _ in range(rng.randint(1, 6)):
            values = (
                (
                    f"{rng.randrange(500):0{w}}"
                    if is_numeric
                    else ("x" * rng.randint(1, w)).ljust(w)
                )
                for w, is_numeric in fields
            )
            records.append("4" + "".join(values) + " " * (rng.random() < 0.15))
        texts.append("".join(records))
    # Include a file that contains no spaces.
    specs[50], texts = (51, "a:25:i b:25:i"), [*texts, ("4" + "0" * 49 + "7") * 3]
    tables, compiled = make_catalogue_tables(specs)
    files = [
        {"feed_file_id": i, "file_name": "x", "file_text": t}
        for i, t in enumerate(texts)
    ]
    made_up.write_tables(tmp_path, tables | {"feed_files": files})
    matches = to_dicts(layouts.layout_match(spark, str(tmp_path)))
    assert len(matches) == len(texts)
    for row in matches:
        scores = {
            i: reference_layout_score(texts[row["feed_file_id"]], layout)
            for i, layout in compiled.items()
        }
        max_evidence = max(
            evidence for fit, evidence in scores.values() if fit >= MIN_FIT
        )
        assert scores[row["layout_id"]] == (pytest.approx(row["fit"]), max_evidence)


def test_layout_match_and_boundary_inference_on_small_feed(spark, tmp_path):
    # Synthetic claims for a feed with 30-character records.
    claims = [
        ("ANN", 20240105, "001250"),
        ("ROBERT", 20240211, "00987{"),
        ("LI", 20231230, "000043"),
    ]
    records = [
        "0SENDER",
        *(f"4{name:10}{day}{amount}" for name, day, amount in claims * 4),
    ]
    text = "\n".join(record.ljust(30) for record in records)
    header_trailer_specs = dict.fromkeys(
        [HEADER, TRAILER], "code:1:i sender:10 filler:19"
    )
    detail_specs = {
        1: "code:1:i name:8 day:8 amount:6:4,2 filler:7 sender:10",
        2: "code:1:i name:10 day:8 amount:6:4,2 filler:5 sender:10",
        3: "code:1:i amount:6:4,2 name:10 day:8 filler:5 sender:10",
    }
    files = [
        (2, text),
        (None, text),
        (77, text.replace("\n", "")),
        (None, None),
        (None, "é" * 60),
    ]
    made_up.write_tables(
        tmp_path,
        {
            "layout_configs": [
                {"layout_id": i, "feed_name": "f", "version_no": i, "record_length": 30}
                for i in detail_specs
            ],
            "layout_fields": [
                row | {"layout_id": i}
                for i, spec in detail_specs.items()
                for row in made_up.parse_layout(
                    header_trailer_specs | {DETAIL: spec}, 30
                )[1]
            ],
            "feed_files": [
                {
                    "feed_file_id": i,
                    "layout_id": layout_id,
                    "file_name": "x",
                    "file_text": content,
                }
                for i, (layout_id, content) in enumerate(files)
            ],
        },
    )
    matches_df = layouts.layout_match(spark, str(tmp_path)).select(
        "feed_file_id", "layout_id"
    )
    assert_rows_equal(matches_df, [(1, 2), (2, 2), (3, None), (4, None)])
    inferred_df = layouts.layout_boundary_inference(spark, str(tmp_path)).filter(
        "sheet = 'Details'"
    )
    assert_rows_equal(
        inferred_df.select("start_pos", "width", "content"),
        [
            (1, 1, "digits"),
            (2, 10, "text"),
            (12, 8, "date"),
            (20, 6, "digits"),
            (26, 5, "blank"),
        ],
    )


def test_models_handle_edge_case_rows(on_odd):
    on_odd.start(*MODELS)
    type_predictions = to_dicts(on_odd.result("field_type_model"))
    assert Counter(row["layout_id"] for row in type_predictions) == {1: 6, 2: 7, 4: 5}
    assert {row["n_values"] for row in type_predictions if row["layout_id"] == 1} == {6}
    assert {row["predicted_type"] for row in type_predictions} <= set(FIELD_TYPES)
    examples_sql = """SELECT transaction_id, transaction_id % 5 = 0, transaction_status = 'R'
                  FROM current_claims WHERE transaction_status IN ('P', 'R')"""
    assert_rows_equal(
        on_odd.result("claim_reject_model").drop_columns("score"),
        to_tuples(run_sql(sql.with_ctes(examples_sql), on_odd.data_dir)),
    )
    assert all(
        0 < row["score"] < 1 for row in to_dicts(on_odd.result("claim_reject_model"))
    )
    assert all(
        0 < row["expected"] < math.inf
        for row in to_dicts(on_odd.result("file_volume_model"))
    )


def test_reject_scores_are_independent_of_holdout_labels_and_partitioning(
    spark, on_odd, tmp_path
):
    def flip_holdout_label(row):
        if (row.get("transaction_id") or 0) % 5:
            return row
        return row | {
            "transaction_status": {"P": "R", "R": "P"}.get(
                row.get("transaction_status")
            )
        }

    made_up.write_tables(
        tmp_path,
        {DETAIL.table: map(flip_holdout_label, made_up.odd_tables()[DETAIL.table])},
    )
    scores_df = predictions.claim_reject_model(spark, str(tmp_path)).select(
        "transaction_id", "score"
    )
    original_scores = on_odd.result("claim_reject_model").select(
        ["transaction_id", "score"]
    )
    assert sorted(to_tuples(scores_df)) == sorted(to_tuples(original_scores))


def test_predicted_types_are_independent_of_holdout_labels(spark, tmp_path):
    tables = made_up.odd_tables()

    def predict_types(conversion):
        augmented_tables = {}
        for name in ("layout_configs", "layout_fields", "feed_files"):
            holdout_overrides = {
                "layout_id": 10,
                "feed_name": "z",
                "conversion": conversion,
                "size": "4",
            }
            source_rows = (row for row in tables[name] if row["layout_id"] == 1)
            holdout_rows = [
                row | holdout_overrides | {"feed_file_id": 100 + n}
                for n, row in enumerate(source_rows)
            ]
            augmented_tables[name] = tables[name] + holdout_rows
        data_dir = made_up.write_tables(tmp_path / conversion, augmented_tables)
        rows = to_dicts(predictions.field_type_model(spark, str(data_dir)))
        labels = {row["true_type"] for row in rows if row["held_out"]}
        return labels, {
            (row["layout_id"], row["ord"]): row["predicted_type"] for row in rows
        }

    (text_labels, text_preds), (numeric_labels, numeric_preds) = predict_types(
        "text"
    ), predict_types("numeric")
    assert (text_labels, numeric_labels) == ({"string"}, {"bigint"})
    assert text_preds == numeric_preds


def test_expected_volumes_are_independent_of_holdout_counts(spark, on_odd, tmp_path):
    details = made_up.odd_tables()[DETAIL.table]
    holdout = [row for row in details if row["load_date"] == made_up.day(3, 1)]
    made_up.write_tables(tmp_path, {DETAIL.table: details + 9 * holdout})
    columns = ["source_file_name", "load_date", "expected"]
    actual_df = predictions.file_volume_model(spark, str(tmp_path)).select(columns)
    assert_rows_equal(
        actual_df, to_tuples(on_odd.result("file_volume_model").select(columns))
    )


def test_models_return_defaults_without_training_data(spark, tmp_path):
    tables = made_up.odd_tables()
    holdout_tables = {
        name: [row | {"layout_id": 5} for row in tables[name] if row["layout_id"] == 1]
        for name in ("layout_configs", "layout_fields", "feed_files")
    }
    claim = made_up.make_stored_row(
        DETAIL, 1, "a", made_up.day(3, 1), transaction_id=5, transaction_status="R"
    )
    data_dir = str(
        made_up.write_tables(tmp_path, holdout_tables | {DETAIL.table: [claim]})
    )
    types_df = predictions.field_type_model(spark, data_dir).select("predicted_type")
    assert_rows_equal(types_df, [("string",)] * 6)
    assert_rows_equal(
        predictions.claim_reject_model(spark, data_dir).select("score"), [(0.5,)]
    )
    assert_rows_equal(
        predictions.file_volume_model(spark, data_dir).select("expected"), [(1.0,)]
    )
