"""CLI tests, run in-process against the test SparkSession."""

import json

import pytest

from termloom import Table
from termloom.cli import main
from tests.towns import towns


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.splitlines()

    return run_cli


def test_default_command_runs_document_search(spark, run, sample_dir, tmp_path):
    lines = run("--data", sample_dir, "--out", tmp_path)
    assert [json.loads(line)["place"] for line in lines] == list(range(1, 11))
    assert Table(spark, tmp_path / "result").read().count() == 10
    assert any(line.startswith("search_documents: ") for line in run("jobs"))


def test_create_search_list_and_drop_index(spark, run, tmp_path):
    source_dir = tmp_path / "towns"
    spec_path = tmp_path / "towns.json"
    catalog_args = ("--catalog", tmp_path / "catalog")
    towns(spark).drop("code").write.csv(str(source_dir), header=True)
    fields = [{"type": "TEXT", "name": "name"}, {"type": "NUMERIC", "name": "size"}]
    spec_path.write_text(json.dumps({"name": "towns", "fields": fields}))
    create_args = (
        "create-index",
        *catalog_args,
        "--source",
        source_dir,
        "--format",
        "csv",
        "--definition",
        spec_path,
    )
    assert run(*create_args) == ["towns: 5 documents"]
    run(*create_args, status=1)

    search_args = (
        "search",
        *catalog_args,
        "--index",
        "towns",
        "harbours",
        "--filter",
        "@size:[10 inf]",
    )
    [hit] = map(json.loads, run(*search_args, "--return", "name", "--highlight"))
    assert (hit["doc_key"], hit["name"], hit["total"]) == (
        "town:1",
        "Old <b>Harbour</b>",
        1,
    )

    assert run("indexes", *catalog_args) == ["towns: 5 documents, 6 tokens, 1 segments"]
    run("drop-index", *catalog_args, "--index", "towns")
    run(*search_args, status=1)
