"""Test that matching prunes candidates instead of keeping a score for every file-layout pair."""

import itertools

from claimdock.models import matching
from claimdock.operators.feeds import pack_layouts
from claimdock.plans.inputs import read_valid_layouts, feed_files
from tests import made_up
from tests.compare import assert_rows_equal
from tests.test_models import make_catalogue_tables, reference_layout_score


def test_keeps_only_top_candidates_when_many_layouts_match(spark, tmp_path):
    boundaries = enumerate(itertools.combinations(range(1, 15), 2))
    trailing_fields = "d:1 e:1 f:1 g:1 h:1 i:1 j:1"
    specs = {
        i: (23, f"a:{a} b:{b - a} c:{15 - b} {trailing_fields}")
        for i, (a, b) in boundaries
    }
    tables, compiled_layouts = make_catalogue_tables(specs)
    text = "4xxx  yy   zzzz defghij"
    feed_file = {"feed_file_id": 1, "file_name": "x", "file_text": text}
    data_dir = str(made_up.write_tables(tmp_path, tables | {"feed_files": [feed_file]}))
    layouts_df = matching._with_shape(pack_layouts(read_valid_layouts(spark, data_dir)))

    matches_df = matching._find_matching_shapes(feed_files(spark, data_dir), layouts_df)

    scores = (
        reference_layout_score(text, layout) for layout in compiled_layouts.values()
    )
    candidates = [
        (float(fit), evidence) for fit, evidence in scores if fit >= matching.MIN_FIT
    ]
    second_best = sorted(evidence for _, evidence in candidates)[-2]
    top_candidates = [
        candidate for candidate in candidates if candidate[1] >= second_best
    ]
    assert len(top_candidates) < len(candidates) / 2
    assert_rows_equal(matches_df.select("fit", "evidence"), top_candidates)
