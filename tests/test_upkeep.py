"""Tests for warehouse creation, integrity checks and lookup table updates."""

from datetime import datetime

import pytest
from feedhouse.queries import sql, upkeep
from tests.samples import ACCOUNTS, BRANDS, LABELS, TOKEN, make_export_row
from tests.support import make_df, rows_of, write_dataset


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    extra_labels = [
        (3, "format", None, "NÓTE  "),
        (4, "format", None, "  "),
        (5, "format", None, "x" * 32),
        (3, "content_pillar", None, "x" * 21),
        (3, "strategy_pillar", 2, "Workshop"),
        (4, "strategy_pillar", None, "Workshop"),
        (5, "strategy_pillar", None, "Workshop"),
        (6, "strategy_pillar", 77, "Lost"),
        (1, "mood", None, "Calm"),
    ]
    base_post = {"account_id": 1, "post_text": "hello"}
    return write_dataset(
        tmp_path_factory.mktemp("data"),
        brands=[*BRANDS, (3, "x" * 21), (4, "Alder")],
        social_accounts=[
            *ACCOUNTS,
            (5, 1, "x "),
            (6, 3, "X", "1", TOKEN),
            (10, 77, ""),
        ],
        label_options=[*LABELS, *extra_labels],
        export_files=[
            make_export_row("birch_overview.csv"),
            make_export_row("birch_posts.csv"),
        ],
        stored_posts=[
            {"row_hash": "a", **base_post, "strategy_pillar_id": 2, "format_id": 99},
            {
                "row_hash": "b",
                **base_post,
                "strategy_pillar_id": 1,
                "updated_at": datetime(2026, 1, 1),
            },
            {"row_hash": "c", "account_id": 1, "strategy_pillar_id": 4},
            {"row_hash": "d", "account_id": 88, "strategy_pillar_id": 2},
        ],
    )


def test_only_requested_brands_are_deleted(spark, data_dir, warehouse):
    requested_df = make_df(spark, "brand_id long", [(2,), (3,)])
    result_df = upkeep.cascade_brand_delete(
        spark, data_dir, warehouse.location, requested_df
    )
    assert rows_of(result_df, "brand_id", "deleted") == [(2, False), (3, True)]
    assert rows_of(warehouse.brands.read(), "brand_id") == [(1,), (2,), (4,)]


def test_register_new_accounts_inserts_each_missing_account_once(
    spark, data_dir, warehouse
):
    first_run_df = upkeep.register_new_accounts(spark, data_dir, warehouse.location)
    assert rows_of(first_run_df.filter("is_new")) == [(11, 2, "X", True)]
    second_run_df = upkeep.register_new_accounts(spark, data_dir, warehouse.location)
    assert rows_of(second_run_df.groupBy("is_new").count()) == [(False, 8)]
