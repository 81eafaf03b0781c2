"""The generation flow on small tables: precedents, foreign keys and what a model adds."""

import json

import yaml

from colscope.operators import replies


def records(spark):
    rows = [
        ("1", "store_no", "Store Number", "geographic_identifier"),
        ("2", "STORE_NO", "Store Number", "geographic_identifier"),
        ("3", "store_no", "Shop", "general"),
        ("4", "loyalty_band", "Loyalty Band", "customer_attribute"),
        ("5", "x", "", "financial_amount"),
    ]
    return spark.createDataFrame(rows, "object_id string, column_name string, business_name string, semantic_type string")


def tables(spark):
    visits = spark.createDataFrame([(1, 7, "a"), (2, 7, None), (3, 8, "b")], "visit long, Store_No int, loyalty_band_code string")
    shops = spark.createDataFrame([(7, "x"), (8, "y"), (9, "z")], "store_key long, zzz string")
    return {"visits": visits, "shops": shops}


QUALIFIED = {"visits": "db.visits", "shops": "db.shops"}


def catalog(spark):
    schema = "database string, table_name string, comment string, create_time timestamp, update_time timestamp, table_type string"
    return spark.createDataFrame([], schema)


def counting_model(log, reply):
    """A stand-in for a model that notes every question it gets and answers with ``reply(prompt)``."""

    def model(prompts):
        with open(log, "a") as out:
            out.writelines(json.dumps(p) + "\n" for p in prompts)
        return prompts.map(reply)

    return model


def asked(log):
    return sorted(json.loads(line) for line in open(log)) if log.exists() else []


def test_naming_and_reviews_ask_nothing_again(spark, tmp_path):
    log, store = tmp_path / "log", str(tmp_path / "replies")
    model = counting_model(log, lambda prompt: '{"business_name": "Named", "validation_status": "APPROVED"}')
    columns = spark.createDataFrame([("t", "a"), ("t", "b"), ("t", "a")], "table_name string, column_name string")
    documents = spark.createDataFrame([("d1", "t", "x"), ("d2", "t", "x"), ("d3", "t", None)], "doc_id string, table_name string, content string")
    for _ in range(2):
        assert {r["business_name"] for r in replies.refine_names(replies.ask_for_names(columns, model, reply_dir=store)).collect()} == {"Named"}
        reviews = replies.extract_json(replies.ask_for_reviews(documents, model, reply_dir=store)).collect()
        assert [r["validation_status"] for r in reviews] == ["APPROVED"] * 3
        assert len(asked(log)) == 4
