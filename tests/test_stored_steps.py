"""Tests that the intermediate tables used to resume a run are written without unnecessary work."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfcast.operators.outcomes import screen_variants, with_faults
from shelfcast.operators.validation import make_check
from shelfcast.plans.sync import SyncOptions, SyncRun
from shelfcast.plans.workspace import Workspace
from tests.compare import collect_sorted_tuples
from tests.rows import (
    RUN_AT,
    days_ago,
    make_dataframe,
    make_saved_state,
    make_shop_settings,
    shop,
    variant,
)


def test_only_low_cardinality_columns_are_dictionary_encoded(spark, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    workspace.state.import_history(
        make_dataframe(
            spark,
            "saved_states",
            [make_saved_state(item, days_ago(1)) for item in range(500)],
        )
    )
    tables = make_dataframe(spark, "shop_configs", [shop()]), make_dataframe(
        spark, "product_variants", list(map(variant, range(500)))
    )
    assert SyncRun(workspace, *tables, SyncOptions(RUN_AT)).screened.count() == 500
    footers = [pq.read_metadata(file) for file in tmp_path.rglob("part-*.parquet")]
    row_groups = [
        footer.row_group(index)
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    column_chunks = [
        group.column(index)
        for group in row_groups
        for index in range(group.num_columns)
    ]
    dictionary_columns = {
        chunk.path_in_schema for chunk in column_chunks if chunk.has_dictionary_page
    }
    assert dictionary_columns & {
        "shop_id",
        "outcome",
        "description",
        "fingerprint",
    } == {"shop_id", "outcome"}


def test_quarantine_does_not_revalidate_skipped_rows(spark):
    variants = make_dataframe(spark, "product_variants", [variant(1, price="free")])
    screened = screen_variants(
        variants, make_shop_settings(spark, shop()), RUN_AT.date()
    )
    raising_check = make_check(
        "tripwire", "title", F.raise_error(F.col("title")).cast("boolean")
    )
    assert collect_sorted_tuples(
        with_faults(screened, [raising_check]), "reason", "faults"
    ) == [("bad_price", None)]
