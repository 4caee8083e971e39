"""Test the pipeline end to end, both as a single job and through individual CLI commands."""

from pathlib import Path

import pytest

from cartscore.cli import COMMANDS, main
from cartscore.jobs.chain import read_pipeline_scores, run_chain
from cartscore.jobs.ingest import export_tables
from cartscore.models.training import TrainingSettings
from cartscore.plans.inputs import model_path, store_path
from cartscore.plans.profiles import CUSTOMER_PROFILES_SQL
from cartscore.plans.sampling import CLASS_IMBALANCE_SQL
from cartscore.plans.training import raw_to_scores_job
from cartscore.schemas import LABEL_COL, CUSTOMER_KEY, RAW_TABLE_SCHEMAS
from tests.brute_force import auroc
from tests.comparing import assert_matches_sql


def test_pipeline_scores_every_profile_and_meets_min_auroc(spark, small_dir):
    scores_df = raw_to_scores_job(spark, small_dir)
    passthrough_cols = [
        CUSTOMER_KEY,
        "total_ordenes",
        "reviews_negativas",
        "cuotas_maximas_historico",
        LABEL_COL,
    ]
    profiles_sql = f"""SELECT {", ".join(passthrough_cols)}, coalesce(region, 'Desconocido') AS region
        FROM ({CUSTOMER_PROFILES_SQL})"""
    assert_matches_sql(
        scores_df.select(*passthrough_cols, "region"), profiles_sql, small_dir
    )
    rows = scores_df.collect()
    assert all(
        None not in row and row.score_credito == int(1000 * row.probability)
        for row in rows
    )
    assert auroc([(row.probability, row[LABEL_COL]) for row in rows]) >= 0.9


def test_skips_completed_stages(spark, odd_dir, tmp_path):
    def run(stage: str | None = None) -> list[str]:
        return run_chain(
            spark, odd_dir, str(tmp_path), stage, settings=TrainingSettings(epochs=1)
        )

    with pytest.raises(ValueError, match="before profiles has finished"):
        run("training")
    assert run("profiles") == ["profiles"]
    assert run("profiles") == []
    assert run() == ["features", "training", "scoring"]
    assert run() == []
    customers_sql = f"SELECT {CUSTOMER_KEY} FROM ({CUSTOMER_PROFILES_SQL})"
    assert_matches_sql(
        read_pipeline_scores(spark, str(tmp_path)).select(CUSTOMER_KEY),
        customers_sql,
        odd_dir,
    )


def run_command(name: str, /, **options: str | Path | int) -> int:
    return main(
        [
            name,
            *(f"--{key.replace('_', '-')}={value}" for key, value in options.items()),
        ]
    )


def test_cli_runs_end_to_end_from_ingest_to_scoring(spark, tiny_dir, tmp_path):
    exports, store, artefacts = (
        tmp_path / name for name in ("exports", "store", "artefacts")
    )
    export_tables(spark, tiny_dir, str(exports), RAW_TABLE_SCHEMAS)
    assert run_command("ingest", exports=exports, store=store, cutoff="2018-11-01") == 0
    assert run_command("features", store=store, artefacts=artefacts) == 0
    assert run_command("train", store=store, artefacts=artefacts, epochs=2) == 0
    assert spark.read.parquet(str(artefacts / "run_log" / "epochs")).count() == 2
    assert (
        run_command(
            "score", store=store, model=artefacts / "model", output=tmp_path / "out"
        )
        == 0
    )
    customers_sql = f"SELECT {CUSTOMER_KEY} FROM ({CUSTOMER_PROFILES_SQL})"
    scores_df = spark.read.parquet(str(tmp_path / "out" / "scores"))
    assert_matches_sql(scores_df.select(CUSTOMER_KEY), customers_sql, tiny_dir)


def test_ingest_command_accepts_per_table_paths_and_logs_preview(
    spark, tiny_dir, tmp_path, capsys, caplog
):
    paths = {
        table: str(tmp_path / f"day=1/{table.upper()}") for table in RAW_TABLE_SCHEMAS
    }
    export_tables(spark, tiny_dir, paths, RAW_TABLE_SCHEMAS)
    export_args = map("=".join, paths.items())
    assert (
        main(["ingest", "--store", str(tmp_path / "store"), "--exports", *export_args])
        == 0
    )
    assert "payment_reversal" in capsys.readouterr().out
    assert caplog.text.count("'dias_desde_ultima_compra'") == 3


def test_query_command_runs_named_query(spark, tiny_dir, tmp_path):
    assert (
        run_command("query", name="class_imbalance", data_dir=tiny_dir, output=tmp_path)
        == 0
    )
    assert_matches_sql(spark.read.parquet(str(tmp_path)), CLASS_IMBALANCE_SQL, tiny_dir)


@pytest.mark.usefixtures("spark")
def test_failed_release_checks_return_nonzero_exit_code(odd_dir, tmp_path):
    store = store_path(odd_dir)
    model = model_path(odd_dir)
    assert run_command("check", store=store, model=model, output=tmp_path) == 1


@pytest.mark.usefixtures("spark")
def test_command_logs_error_for_invalid_argument(odd_dir, caplog):
    assert (
        run_command(
            "trial", store=store_path(odd_dir), model=model_path(odd_dir), limit=501
        )
        == 2
    )
    assert "up to 500 profiles" in caplog.text


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_requires_path_arguments(name, capsys):
    with pytest.raises(SystemExit):
        run_command(name)
    assert "arguments are required" in capsys.readouterr().err
