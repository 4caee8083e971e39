"""Test release checks and best checkpoint selection."""

from cartscore.jobs import release
from cartscore.plans.inputs import model_path, store_path
from cartscore.sources.checkpoints import (
    iter_checkpoint_batches,
    load_active_checkpoint,
)
from tests.rows import frame, make_profile, write_rows


def get_failed_checks(report_df) -> dict[str, int]:
    checks = report_df.collect()
    assert len(checks) == 9
    return {check.check_name: check.failed for check in checks if not check.passed}


def test_valid_release_passes_all_checks(spark, tiny_dir, tmp_path):
    profiles_path = write_rows(
        tmp_path / "store.parquet", "stored_profiles", [make_profile("p")]
    )
    report_df = release.check_release(
        spark, profiles_path, model_path(tiny_dir), str(tmp_path / "report")
    )
    assert get_failed_checks(report_df) == {}
    assert release.all_passed(report_df)


def test_reports_all_failed_checks(spark, checkpoint_rows, tmp_path):
    rows = [
        make_profile(None),
        make_profile("p", propenso_credito=2, ticket_maximo=None, total_ordenes=None),
    ]
    profiles_path = str(tmp_path / "store")
    frame(spark, "stored_profiles", rows).drop("region").write.parquet(profiles_path)
    invalid_checkpoint = checkpoint_rows[0] | {"scaler_mean": [], "hidden_layers": None}
    model_file = write_rows(
        tmp_path / "model.parquet", "model_checkpoints", [invalid_checkpoint]
    )
    report_df = release.check_release(
        spark, profiles_path, model_file, str(tmp_path / "report")
    )
    assert not release.all_passed(report_df)
    assert get_failed_checks(report_df) == {
        "required_columns": 1,
        "id_present": 1,
        "label_domain": 1,
        "measures_present": 1,
        "profile_region": 2,
        "model_complete": 2,
    }


def test_checkpoint_selection_breaks_ties_by_earliest_epoch(
    spark, tiny_dir, checkpoint_rows, tmp_path
):
    tied_checkpoints = [
        checkpoint_rows[-1] | {"epoch_no": epoch_no} for epoch_no in (7, -1, 30)
    ]
    model_file = write_rows(
        tmp_path / "model.parquet", "model_checkpoints", tied_checkpoints
    )
    best_path = str(tmp_path / "best")
    rows = release.select_best_checkpoint(
        spark, store_path(tiny_dir), model_file, best_path
    ).collect()
    assert [row.epoch_no for row in rows if row.improved or row.is_best] == [-1]
    assert load_active_checkpoint(spark, best_path).to_record() == tied_checkpoints[1]


def test_checkpoints_are_loaded_in_batches(spark, tiny_dir, checkpoint_rows):
    batches = list(iter_checkpoint_batches(spark, model_path(tiny_dir), size=2))
    loaded_epochs = [checkpoint.epoch_no for batch in batches for checkpoint in batch]
    assert loaded_epochs == sorted(
        (row["epoch_no"] for row in checkpoint_rows), reverse=True
    )
    assert max(map(len, batches)) == 2
