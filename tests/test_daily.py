"""End-to-end tests for the daily load. Files, API responses and the token are synthetic."""

import hashlib
import json
import os
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from feedhouse import cli
from feedhouse.plans.intake import gather
from tests import samples
from tests.samples import RUN_DATE
from tests.support import rows_of, write_dataset

LOOKUPS = {
    "brands": samples.BRANDS[:1],
    "social_accounts": samples.ACCOUNTS[:3],
    "label_options": samples.LABELS[:5],
}
X_POSTS = "Date,Post text,Impressions,Engagements\n" + "".join(
    f'"Mon, Jan 5, 2026",{text},100,{engagements}\n'
    for text, engagements in [("oak table", 5), ("oak chair", 9), ("oak table", 7)]
)
RUN_TIME = datetime(2026, 3, 3, 6, 30)


def make_overview_csv(impressions):
    return f'Date,Impressions\n"Mon, Jan 5, 2026",{impressions}'


def drop(folder, file_name, content, modified_at="2026-03-01T12:00:00+00:00"):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(
        content.encode() if isinstance(content, str) else content
    )
    os.utime(folder / file_name, (0, datetime.fromisoformat(modified_at).timestamp()))


def test_cli_loads_drop_folder_end_to_end(spark, tmp_path, warehouse, capsys):
    run_dir = tmp_path / "drop" / str(RUN_DATE)
    sheets = samples.make_content_sheets(
        [["1/5/2026", "40"]], [["1/5/2026", "hola", "8", "0.5"]]
    )
    drop(run_dir, "alder_overview.csv", make_overview_csv(10))
    drop(
        run_dir.parent / "copy" / run_dir.name,
        "alder_overview.csv",
        make_overview_csv(3),
        "2026-03-01T01:00:00Z",
    )
    drop(run_dir, "alder_content (1).xlsx", samples.make_xlsx(sheets))
    drop(run_dir, "alder_followers.xls", b"not a workbook")
    drop(run_dir, "refused_overview.csv", make_overview_csv(99))
    invalid_lookups = {
        "brands": [*LOOKUPS["brands"], (9, "A name that is too long", "refused")],
        "social_accounts": [*LOOKUPS["social_accounts"], (9, 9, "X")],
    }
    legacy_terms = [("x", "al", "pine", 1.0)]
    warehouse_args = ["--warehouse", warehouse.location]
    data_args = [
        "--data",
        write_dataset(tmp_path, legacy_terms=legacy_terms, **LOOKUPS | invalid_lookups),
    ]
    sync_args = [
        "sync",
        *warehouse_args,
        *data_args,
        "--stand-in-models",
        "--drop-folder",
        str(run_dir.parent),
    ]

    with pytest.raises(SystemExit):
        cli.main(["check", *warehouse_args])
    assert cli.main(["create", *warehouse_args, *data_args]) == 0
    assert cli.main(["migrate", *warehouse_args, *data_args, "--stand-in-models"]) == 0
    assert cli.main(sync_args) == 0
    assert "unreadable_file" in capsys.readouterr().out
    assert rows_of(warehouse.metrics.read(), "account_id", "impressions") == [
        (1, 10),
        (2, 40),
    ]
    assert rows_of(warehouse.posts.read(), "post_text", "engagements") == [("hola", 4)]
    assert rows_of(warehouse.terms.read(), "term") == [("pine",)]

    history = warehouse.runs.history()
    assert cli.main(sync_args) == 0 and warehouse.runs.history() == history
    drop(
        run_dir,
        "alder_overview.csv",
        make_overview_csv(11),
        "2026-03-02T09:00:00+00:00",
    )
    assert cli.main(sync_args) == 0
    assert rows_of(warehouse.metrics.read(), "impressions") == [(11,), (40,)]
    assert len(list(run_dir.iterdir())) == 4

    assert cli.main(["compact", *warehouse_args]) == 0
    compacted_df = spark.read.parquet(capsys.readouterr().out.splitlines()[-3])
    assert rows_of(compacted_df, "impressions") == [(11,), (40,)]
    assert cli.main(["check", *warehouse_args]) == 0
    warehouse.accounts.replace(warehouse.accounts.read().filter("account_id > 1"))
    assert cli.main(["check", *warehouse_args]) == 1
    findings_df = spark.read.parquet(warehouse.path("findings/00000001-*"))
    assert rows_of(findings_df, "table_name") == [("metrics",), ("terms",)]
