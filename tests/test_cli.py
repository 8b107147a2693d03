"""End-to-end CLI tests, from a file of synthetic transactions to paginated alerts."""

import json
import re
from pathlib import Path

import pytest

from cardrisk.cli import main
from cardrisk.plans.catalog import PLANS
from cardrisk.schemas import TABLE_SCHEMAS
from cardrisk.sources.tables import read_table


@pytest.fixture
def cardrisk(spark, capsys, tmp_path):
    """Return a CLI runner that expands ``@`` to ``tmp_path`` and parses stdout as JSON Lines."""

    def run(command: str) -> list[dict]:
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run


def test_replay_score_read_and_rescore(cardrisk, tmp_path):
    payments = [
        {"transaction_id": "small", "card_id": "a", "amount": 70, "timestamp": 2},
        {"transaction_id": "large", "card_id": "b", "amount": 70_000, "timestamp": 1},
    ]
    (tmp_path / "payments.json").write_text(json.dumps(payments, indent=2))
    for _ in range(2):
        cardrisk("replay @payments.json --skipped @skipped --topic-folder @topic")
        cardrisk(
            "score --topic-folder @topic --stores @stores --checkpoint @state --once"
        )

    page = cardrisk("transactions --stores @stores")
    assert [row["transaction_id"] for row in page] == ["small", "large"]
    (alert,) = cardrisk("alerts --stores @stores --reason large_amount")
    assert (alert["transaction_id"], alert["score"]) == ("large", 0.5)
    assert cardrisk("transaction small --stores @stores")[0]["currency"] == "USD"
    assert cardrisk("repair --stores @stores") == [{"recovered": 0}]
    changes = cardrisk("rescore --stores @stores --amount-threshold 50")
    assert changes == [{"change_kind": "insert", "count": 1}]
    cardrisk("compact --stores @stores")
    assert [row["row_count"] for row in cardrisk("counts --stores @stores")] == [2, 2]


def test_intake_publishes_accepted_submissions_for_scoring(
    cardrisk, spark, awkward_dir, tmp_path
):
    read_table(spark, awkward_dir, "submissions").write.parquet(f"{tmp_path}/inbox")
    topic_args = "--topic-folder @topic --once"
    cardrisk(
        f"intake --submissions @inbox --answers @answers --checkpoint @intake {topic_args}"
    )
    cardrisk(
        f"score --stores @stores --keep-resends --checkpoint @scoring {topic_args}"
    )
    receipt_count = spark.read.parquet(f"{tmp_path}/answers/receipts").count()
    assert cardrisk("counts --stores @stores")[0]["row_count"] == receipt_count > 0


def test_repair_is_noop_after_backfill(cardrisk, awkward_dir):
    cardrisk(
        f"backfill {awkward_dir}/raw_transactions.parquet --load-id week --stores @stores"
    )
    assert len(cardrisk("alerts --stores @stores --limit 3")) == 3
    assert cardrisk("repair --stores @stores") == [{"recovered": 0}]


def test_run_command_writes_plan_output(cardrisk, spark, awkward_dir, tmp_path):
    cardrisk(f"run transactions_page --data {awkward_dir} --output @page")
    assert spark.read.parquet(f"{tmp_path}/page").count() == 50


def test_all_plans_are_listed(capsys):
    main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )


def test_docs_cover_all_plans_and_tables():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert (
        set(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE))
        == PLANS.keys() | TABLE_SCHEMAS.keys()
    )


@pytest.mark.parametrize(
    "command",
    [
        "transaction unknown --stores @none",
        "alerts --stores @none --limit 501",
        "score --topic-folder @topic --stores @none --checkpoint @state --once --max-per-trigger 9",
    ],
)
def test_unknown_id_and_invalid_arguments_exit_with_error(cardrisk, command):
    with pytest.raises(SystemExit) as exc_info:
        cardrisk(command)
    assert exc_info.value.code
