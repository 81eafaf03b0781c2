"""Long texts are counted by a digest and fetched only where they rank."""

from colscope.operators import profile


def test_ranks_of_long_values_equal_those_of_whole_texts(spark):
    head = "é" * profile.HEAD_CHARS
    values = [head, head + "b", head + "a", head + "c", head + "c", "x", "x", "x", None, "", head[:-1], head + "a" * 5000]
    tables = {"t": spark.createDataFrame([(v, i) for i, v in enumerate(values)], "v string, `odd name` int"), "u": spark.createDataFrame([(head + "z",)], "v string")}
    counts = profile.value_counts(tables)
    for k in (1, 2, 3, 4, 5, 6, 20):
        expected = sorted(map(tuple, profile.top_values(tables, k, counts).collect()))
        assert sorted(map(tuple, profile.top_values(tables, k).collect())) == expected
        shares = sorted(map(tuple, profile.value_distribution(tables, k, counts).collect()))
        assert sorted(map(tuple, profile.value_distribution(tables, k).collect())) == shares
    assert sorted(map(tuple, profile.column_stats(tables).collect())) == sorted(map(tuple, profile.column_stats(tables, counts).collect()))


def test_long_texts_are_not_shuffled(spark):
    table = spark.createDataFrame([("a" * 100_000 + str(i),) for i in range(50)], "v string")
    longest = profile.short_value_counts({"t": table}).selectExpr("max(length(value))").first()[0]
    assert longest <= 2 * profile.HEAD_CHARS + 1
