"""End-to-end CLI tests, from warehouse initialization to a populated ledger."""

import shutil
from types import SimpleNamespace

import pytest

from tests.support import (
    NOON,
    as_record,
    make_delivery,
    responses,
    collect_sorted_tuples,
)
from wagewheel.cli import discover_jobs, main
from wagewheel.plans.staging import FEED_QUARANTINE
from wagewheel.schema import DM_COURIER_LEDGER, STG_DELIVERIES
from wagewheel.session import get_shared_folder
from wagewheel.sources.warehouse import open_tables


def test_init_run_stream_report_and_tidy(spark, tables, root, tmp_path, capsys):
    pages = responses(
        ("couriers", NOON, [{"_id": "ann", "name": "Ann"}]),
        ("deliveries", NOON, [as_record(make_delivery(1, tip_sum=100)), 7]),
    )
    landing = tmp_path / "landing"
    landing.mkdir()
    shutil.copy(f"{tables(api_responses=pages)}/api_responses.parquet", landing)
    policy = tmp_path / "policy.json"
    policy.write_text(
        '{"tariff": {"tiers": [[null, 0.05, 1], [4, 0.5, 1]], "tip_share": 1}}'
    )

    assert main(["init", root]) == 0
    assert main(["run", str(landing), root, "--policy", str(policy)]) == 0
    ledger_df = open_tables(spark, root).read(DM_COURIER_LEDGER)
    assert collect_sorted_tuples(ledger_df, "courier_name", "courier_reward_sum") == [
        ("Ann", 600)
    ]

    assert main(["quarantine", root, "--out", str(tmp_path / "rejects")]) == 0
    rejected_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted_tuples(rejected_df) == [
        (str(NOON), "stg_deliveries", "not_object", "7")
    ]

    output_path = str(tmp_path / "top")
    assert (
        main(["job", "top_couriers_by_month", root, "places=1", "--out", output_path])
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(output_path), "place", "payout_share"
    ) == [(1, 1.0)]

    assert main(["stream", "staging", str(landing), root]) == 0
    superseded = open_tables(spark, root).addresses([STG_DELIVERIES, FEED_QUARANTINE])
    capsys.readouterr()
    assert main(["tidy", root]) == 0
    assert (
        "stg_deliveries" not in capsys.readouterr().out
    ), "merged rows that no run has read yet"
    assert main(["run", str(landing), root, "--policy", str(policy)]) == 0
    assert main(["tidy", root]) == 0
    assert sorted(capsys.readouterr().out.split()) == sorted(
        sum(superseded.values(), [])
    )
    assert open_tables(spark, root).read(STG_DELIVERIES).count() == 2


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["init", "{root}"], "holds a warehouse"),
        (["log", "{root}/elsewhere"], "holds no warehouse"),
        (["job", "nothing", "{root}"], "no job nothing"),
        (["job", "top_couriers_by_month", "{root}", "size=1"], "there are: places"),
        (
            ["job", "top_couriers_by_month", "{root}", "places=many"],
            "can't read 'many'",
        ),
        (["job", "feed_run_health", "{root}"], "api_responses is an input"),
    ],
)
def test_invalid_commands_fail_with_error_message(
    warehouse, root, capsys, arguments, message
):
    assert main([argument.format(root=root) for argument in arguments]) == 1
    assert message in capsys.readouterr().err


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(discover_jobs())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
