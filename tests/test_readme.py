"""Test that the README examples run as written."""

import re
from pathlib import Path


def test_readme_examples_run(spark, tmp_path, capsys):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    exec(
        "\n".join(re.findall(r"```python\n(.*?)```", readme, re.DOTALL)),
        {"folder": tmp_path},
    )
    stdout = capsys.readouterr().out
    assert "Old <b>Harbour" in stdout
    assert stdout.count("town:1") == 7
