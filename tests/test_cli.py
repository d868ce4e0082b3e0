from __future__ import annotations

import json

import pytest

from stayline.cli import main
from stayline.queries.common import REFERENCE_DATE
from stayline.sources.live import LiveTable
from stayline.sources.store import TableStore
from stayline.streaming.aggregates import get_current_rfm
from stayline.streaming.runner import Streams


def test_run_and_downstream_commands_with_custom_settings(
    spark, sample_folder, store, tmp_path
):
    settings_path = tmp_path / "rules.json"
    settings_path.write_text(
        json.dumps({"campaigns": {"percents": [50], "budgets": [100]}})
    )
    io_args = ["--input", sample_folder, "--output", store.folder]
    settings_args = ["--settings", str(settings_path)]
    date_args = ["--reference-date", "2026-03-01"]

    options = ["--supplied-scores", "--sentiment", "weights", "--format", "csv"]
    assert main(["run", *io_args, *date_args, *settings_args, *options]) == 0
    export = TableStore(spark, f"{store.folder}/export", "csv")
    assert [row.scenario for row in export.read("CampaignScenarios").collect()] == [
        "Top 50%"
    ]
    assert store.notes("sentiment_customer")["engine"] == "model"

    assert main(["check", *io_args]) == 1
    assert main(["analyse", "--output", store.folder, *settings_args]) == 0
    assert [row.budget for row in store.read("budget_plan").collect()] == [100]
    assert (
        main(
            [
                "merge-actions",
                "--output",
                store.folder,
                "--to",
                str(tmp_path),
                *date_args,
            ]
        )
        == 0
    )
    actions_df = LiveTable(spark, str(tmp_path), "action_list").read()
    assert actions_df.count() == store.read("features").count()


def test_query_and_stream_commands_write_results(spark, sample_folder, store):
    io_args = ["--input", sample_folder, "--output", store.folder]
    assert main(["query", "transactions_summary", *io_args]) == 0
    assert main(["stream", "rfm", *io_args, "--reference-date", "2026-03-01"]) == 0
    rfm_df = get_current_rfm(
        Streams(spark, sample_folder, store.folder), REFERENCE_DATE
    )
    assert rfm_df.count() == store.read("transactions_summary").count() > 0


def test_missing_inputs_are_reported_on_one_line(store, capsys):
    io_args = ["--input", store.folder, "--output", store.folder]
    assert (
        main(["stage", "customer_features", *io_args, "--reference-date", "2026-03-01"])
        == 1
    )
    assert "rfm_base, sentiment_customer" in capsys.readouterr().err


def test_unknown_settings_fail_fast(tmp_path, capsys):
    settings_path = tmp_path / "rules.json"
    settings_path.write_text(json.dumps({"helth": {}}))
    with pytest.raises(SystemExit):
        main(["analyse", "--output", str(tmp_path), "--settings", str(settings_path)])
    assert "no setting named helth" in capsys.readouterr().err
