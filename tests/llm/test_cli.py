"""The password, email address and URL lists in this module are synthetic test data."""

import pytest
from pyspark.errors import AnalysisException

from arrears.llm.cli import main
from arrears.sources.tables import create_small_df
from tests.llm.corpus import generate_text
from tests.support import collect_sorted_rows

TEXTS = [
    generate_text(80, 1),
    generate_text(80, 1),
    f"{generate_text(40, 2)} {generate_text(30, 3)}",
    "password: not-a-real-one",
    "write to nobody@mail.example",
    "Released under the MIT License.",
    None,
]


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "docs": (
            [
                (doc_id, text, f"https://site{doc_id % 2}.test/", doc_id)
                for doc_id, text in enumerate(TEXTS)
            ],
            "doc_id bigint, text string, url string, fetched_at bigint",
        ),
        "benchmark": ([(0, generate_text(30, 3))], "item_id bigint, text string"),
        "lists": (
            [("spam", "block", "site1.test", "add", 2)],
            "list_name string, verdict string, pattern string, action string, effective_at bigint",
        ),
    }
    for name, (rows, schema) in tables.items():
        create_small_df(spark, rows, schema).write.parquet(f"{input_dir}/{name}")
    return input_dir


@pytest.mark.parametrize(
    ("job", "condition", "ids"),
    [
        ("quality", "true", [0, 1, 2]),
        ("quality --report", "NOT kept", [3, 4, 5, 6]),
        ("near-duplicates --radius 2", "true", [0, 2, 3, 4, 5, 6]),
        ("repeated-lines --paragraphs", "text = ''", [1]),
        ("decontaminate --benchmark {}/benchmark", "true", [0, 1, 3, 4, 5, 6]),
        ("secrets", "text = '[REDACTED]'", [3]),
        ("personal-data", "text = 'write to [EMAIL]'", [4]),
        ("licenses", "array_contains(licenses, 'mit')", [5]),
        ("urls --lists {}/lists", "true", [0, 1, 2, 4, 6]),
        ("score --learn-from doc_id=0", "n_known = n_tokens", [0, 1, 6]),
        ("tokenize", "size(ids) = 0", [6]),
    ],
)
def test_each_job_writes_expected_output(spark, inputs, output, job, condition, ids):
    main(
        [
            *(arg.format(inputs) for arg in job.split()),
            "--input",
            f"{inputs}/docs",
            "--output",
            output,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output).filter(condition).select("doc_id")
    ) == [(doc_id,) for doc_id in ids]


def test_does_not_overwrite_existing_table(inputs):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(
            ["secrets", "--input", f"{inputs}/docs", "--output", f"{inputs}/benchmark"]
        )
