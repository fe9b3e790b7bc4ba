from pyspark.sql import functions as F

from stargauge.functions import exprs

BASE = "https://raw.githubusercontent.com/o/r/HEAD/"


def _rewrite(spark, text, name="o/r"):
    df = spark.createDataFrame([(text, name)], "t string, n string")
    return df.select(exprs.absolutize_images(F.col("t"), F.col("n"))).first()[0]


def test_relative_images_are_prefixed(spark):
    assert _rewrite(spark, "![a](x.png)") == f"![a]({BASE}x.png)"
    assert _rewrite(spark, '<img w="1" src="x.png">') == f'<img w="1" src="{BASE}x.png">'
    for target in ("/x.png", "HTTP://h/x", "data:image/png;base64,AA", "./x"):
        assert _rewrite(spark, f"![a]({target})") == f"![a]({BASE}{target})"


def test_absolute_and_other_links_untouched(spark):
    for text in ("![a](https://h/x.png)", "<img src='x.png'>", "[l](doc.md)", "plain text"):
        assert _rewrite(spark, text) == text


def test_base_inserted_literally(spark):
    assert _rewrite(spark, "![a](x)", name="o$1/r\\2") == "![a](https://raw.githubusercontent.com/o$1/r\\2/HEAD/x)"


def test_description_preview(spark):
    df = spark.createDataFrame([("a" * 200,), ("a" * 201,), ("",), (None,)], "d string")
    got = [r[0] for r in df.select(exprs.description_preview(F.col("d"))).collect()]
    assert got == ["a" * 200, "a" * 200 + "…", "N/A", "N/A"]


def test_category_follows_topic_order(spark):
    df = spark.createDataFrame([(["llm", "rag"],), (["rag", "llm"],), (["LLM"],), ([],), (None,),
                                (["generative-ai", "yolo"],)], "t array<string>")
    got = [r[0] for r in df.select(exprs.category(F.col("t"))).collect()]
    assert got == ["LLM / Language Models", "RAG / Retrieval", "Other AI", "Other AI", "Other AI", "Computer Vision"]


def test_fixed_decimals_round_half_even_on_stored_value(spark):
    df = spark.createDataFrame([(0.8125,), (0.0005,), (1234.565,), (None,)], "x float")
    got = [r[0] for r in df.select(exprs.fixed_decimals(F.col("x"), 3)).collect()]
    assert got == [format(0.8125, ".3f"), format(float.fromhex((0.0005).hex()), ".3f"), "1234.565", "N/A"]
