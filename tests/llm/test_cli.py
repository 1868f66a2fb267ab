import inspect

import pytest
from pyspark.errors import AnalysisException

from freightloom.llm import cli
from tests.llm.building import index_by_doc_id, create_documents_df, generate_text


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command on eight documents; the last two are synthetic low-quality text."""
    texts = [generate_text(seed, 100 + 50 * seed) for seed in range(6)] + [
        "ДА " * 90,
        "НЕТ " * 200,
    ]
    rows = [
        (doc_id, text, "aa" if doc_id < 6 else "bb")
        for doc_id, text in enumerate(texts)
    ]
    create_documents_df(spark, rows).selectExpr(
        "*", "int(doc_id < 6) AS quality"
    ).write.parquet(str(tmp_path / "documents"))

    def run_command(name, output, *options):
        cli.main(
            [
                name,
                str(tmp_path / "documents"),
                str(tmp_path / output),
                *map(str, options),
            ]
        )
        return spark.read.parquet(str(tmp_path / output))

    return run_command


def test_saved_models_are_applied_by_a_later_command(run, tmp_path):
    run("train-quality", "quality", "--labels", tmp_path / "documents")
    assert sorted(
        index_by_doc_id(run("filter-quality", "good", "--model", tmp_path / "quality"))
    ) == list(range(6))
    run("train-language", "languages")
    predictions_df = run(
        "identify-language", "identified", "--model", tmp_path / "languages"
    )
    assert predictions_df.filter("lang_pred = lang").count() == 8


def test_existing_output_is_not_overwritten(run):
    assert run("rules", "judged").filter("kept").count() == 6
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("rules", "judged")


@pytest.mark.parametrize(
    "command",
    [
        "exact-dedup in out --index digests",
        "exact-dedup in out --index digests --compact-into compact",
        "near-dedup in out --percent 90",
        "line-dedup in out --min-lines 3",
        "passage-dedup in out",
        "encode in out --ranks ranks.txt",
        "pack in out --tokenizer tokenizer.json --end-id 1",
        "shard in out --by lang source --shards 4",
    ],
)
def test_command_options_match_job_signature(command):
    arguments = vars(cli.build_parser().parse_args(command.split()))
    inspect.signature(arguments.pop("job")).bind(
        arguments.pop("documents"), **arguments
    )
