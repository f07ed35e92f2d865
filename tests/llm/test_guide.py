"""Test that the example in the corpus README runs as written."""

import re
from importlib.resources import files


def test_readme_example_runs(spark, sample_dir, tmp_path):
    readme = files("ackline.llm").joinpath("README.md").read_text()
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    namespace = {"spark": spark, "data_dir": sample_dir, "shared": f"file:{tmp_path}"}
    exec(example, namespace)
    pieces_df = spark.read.parquet(f"{tmp_path}/sequences").selectExpr("inline(pieces)")
    assert (
        pieces_df.select("doc_id").distinct().count() == namespace["scores"].count() > 0
    )
