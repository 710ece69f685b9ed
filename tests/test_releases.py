"""Models and tables stay readable while they are replaced."""

import pytest

from cellarml import releases
from cellarml.operators.models import TermsLinearModel, load_model, save_model


class Stopped(TermsLinearModel):
    """A model whose job stops when part of it is written."""

    def write(self):
        writer, save = super().write(), TermsLinearModel.write(self).save

        def half(path):
            save(f"{path}/part")
            raise KeyboardInterrupt

        writer.save = half
        return writer


def test_a_job_stopped_while_saving_leaves_the_model_before(spark, scratch):
    path = f"{scratch}/model"
    with pytest.raises(KeyboardInterrupt):
        save_model(Stopped(1.0, [0.0] * 11), path)
    save_model(TermsLinearModel(2.0, [0.0] * 11), path)  # the stopped save doesn't count as a model
    with pytest.raises(KeyboardInterrupt):
        save_model(Stopped(3.0, [0.0] * 11), path, overwrite=True)
    assert load_model(spark, path).getOrDefault("intercept") == 2.0
    with pytest.raises(FileExistsError):
        save_model(TermsLinearModel(4.0, [0.0] * 11), path)
    save_model(TermsLinearModel(5.0, [0.0] * 11), f"{path}/", overwrite=True)
    assert load_model(spark, path).getOrDefault("intercept") == 5.0


def test_a_model_folder_without_versions_can_be_read_and_replaced(spark, scratch):
    path = f"{scratch}/model"
    TermsLinearModel(1.0, [0.0] * 11).write().save(path)
    assert load_model(spark, path).getOrDefault("intercept") == 1.0
    save_model(TermsLinearModel(2.0, [0.0] * 11), path, overwrite=True)
    assert load_model(spark, path).getOrDefault("intercept") == 2.0


def test_a_table_can_be_replaced_from_its_own_rows(spark, scratch):
    path = f"{scratch}/table"
    first = releases.replace_table(spark.range(3), path)
    for _ in range(10):
        releases.replace_table(spark.read.parquet(releases.current(path)).selectExpr("id + 1 AS id"), path)
    failing = spark.range(9).selectExpr("IF(id = 8, raise_error('stopped'), id) AS id")
    with pytest.raises(Exception, match="stopped"):
        releases.replace_table(failing, path)
    assert {r["id"] for r in spark.read.parquet(releases.current(path)).collect()} == {10, 11, 12}
    assert spark.read.parquet(first).count() == 3  # a reader of an earlier version isn't disturbed
