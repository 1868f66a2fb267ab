from pathlib import Path
from urllib.parse import urlparse

import pytest

from freightloom.sources.scratch import materialize, scratch_folder, short_lived


def get_input_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_context_exit_deletes_only_intermediate_results(spark):
    source_df = materialize(spark.range(10))
    scratch_dirs = {}

    def build_intermediate():
        with short_lived(
            spark, lambda: materialize(source_df.filter("id > 2"))
        ) as inner_df:
            scratch_dirs["inner"], outer_df = get_input_dir(inner_df), materialize(
                inner_df.filter("id > 5")
            )
        assert not scratch_dirs["inner"].exists()
        return outer_df

    with short_lived(spark, build_intermediate) as intermediate_df:
        scratch_dirs["outer"], result_df = get_input_dir(intermediate_df), materialize(
            intermediate_df
        )
    assert not scratch_dirs["outer"].exists()
    assert (source_df.count(), result_df.count()) == (10, 4)


def test_cleans_up_scratch_dirs_on_failure(spark):
    created_dirs = []

    def create_dir_and_fail():
        created_dirs.append(Path(urlparse(scratch_folder(spark, "doomed")).path))
        raise ValueError("A step failed.")

    with pytest.raises(ValueError, match="A step failed"), short_lived(
        spark, create_dir_and_fail
    ):
        pass
    assert not created_dirs[0].exists()
    assert created_dirs[0].parent.name not in scratch_folder(spark, "later")
