"""Names for columns from recorded replies, a model and rules."""

import datetime as dt

from colscope.operators.replies import name_columns


def test_names_come_from_the_latest_usable_reply_then_the_model_then_rules(spark, tmp_path):
    columns = spark.createDataFrame(
        [("a", "t", "cust_nm"), ("b", "u", "cust_nm"), ("a", "t", "cust_nm"), ("a", "t", "dest_zip"), ("a", "u", "crewSize"), ("a", "u", "Cust_nm")],
        "database string, table_name string, column_name string",
    )
    day = [dt.datetime(2024, 1, d + 1) for d in range(6)]
    # Made-up replies: usable, later but broken, of another stage, and about an unlisted column.
    replies = spark.createDataFrame(
        [
            (1, "a.t", "naming", "cust_nm", '{"business_name": "Old"}', day[1]),
            (2, "a.t", "naming", "cust_nm", 'so: {"business_name": "Client Name"}', day[2]),
            (3, "b.u", "naming", "cust_nm", '{"business_name": "Same Time"}', day[2]),
            (4, "b.u", "naming", "cust_nm", "no idea", day[5]),
            (5, "a.t", "review", "dest_zip", '{"business_name": "Wrong"}', day[1]),
            (6, "a.t", "naming", "other", '{"business_name": "Other"}', day[1]),
        ],
        "reply_id long, table_name string, stage string, subject string, reply string, received_at timestamp",
    )

    def named(model=None):
        rows = name_columns(columns, replies, model, str(tmp_path / "replies")).collect()
        assert len(rows) == 5
        return {(r["database"], r["table_name"], r["column_name"]): (r["business_name"], r["source"]) for r in rows}

    plain = named()
    assert plain["a", "t", "cust_nm"] == plain["b", "u", "cust_nm"] == ("Same Time", "recorded")
    assert plain["a", "t", "dest_zip"][1] == plain["a", "u", "crewSize"][1] == plain["a", "u", "Cust_nm"][1] == "rule"
    asked = tmp_path / "asked"

    def model(prompts):
        with open(asked, "a") as out:
            out.writelines(p + "\n" for p in prompts)
        return prompts.map(lambda p: '{"business_name": "Crew"}' if "crewSize" in p else "?")

    for _ in range(2):
        found = named(model)
        assert found["a", "u", "crewSize"] == ("Crew", "model")
        assert {k: v for k, v in found.items() if k[2] != "crewSize"} == {k: v for k, v in plain.items() if k[2] != "crewSize"}
        assert len(asked.read_text().splitlines()) == 3
