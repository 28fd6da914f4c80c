"""Stock levels replayed from a database log of JSON events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.relational import running_total
from orchard.operators.sequences import next_value, prev_value
from orchard.session import checkpoint_root

# Events from before the table had `reserved` lack that member.
STOCK_EVENT = ("seq long, op_type string, change_ts string, "
               "row struct<warehouse_id: long, product_id: long, qty: long, reserved: long>")
# Changes by seq that one task orders for one stock row at most.
PIECE = 1_000_000


def read_stock_events(events: DataFrame, folder: str) -> DataFrame:
    """Parse the JSON column `value` in one pass: typed changes go to
    `folder`/kind=changes, events that can't be placed go with the reason to
    `folder`/kind=rejects. Returns the changes."""
    parsed = events.select("value", F.inline(F.array(F.from_json("value", STOCK_EVENT)))).select("*", "row.*")
    reason = (F.when(F.col("row").isNull(), "no_stock_row").when(F.col("seq").isNull(), "no_seq")
              .when(F.col("warehouse_id").isNull(), "no_warehouse_id").when(F.col("product_id").isNull(), "no_product_id"))
    left = F.col("qty") - F.coalesce("reserved", F.lit(0))
    out = (F.coalesce(F.upper(F.trim("op_type")), F.lit("")) != "DELETE") & F.coalesce(left <= 0, F.lit(False))
    typed = parsed.select("warehouse_id", "product_id", "seq", F.col("change_ts").try_cast("timestamp").alias("change_ts"),
                          out.alias("out"), reason.alias("reason"), F.when(reason.isNotNull(), F.col("value")).alias("value"))
    (typed.withColumn("kind", F.when(F.col("reason").isNull(), "changes").otherwise("rejects"))
     .write.partitionBy("kind").parquet(folder))
    stored = events.sparkSession.read.schema(typed.schema.add("kind", "string")).parquet(folder)
    return stored.where(F.col("kind") == "changes").drop("kind", "reason", "value")


def stock_outages(events: DataFrame, folder: str) -> DataFrame:
    """The unbroken times in which a product was out of stock in a warehouse,
    numbered per warehouse and product.

    Changes apply in order of seq; an event delivered twice changes nothing. A
    product is out while its quantity less what is reserved is 0 or below; a
    deleted stock row, or one without a quantity, isn't out. `ended_at` is NULL
    while the product is still out."""
    stock, piece = ["warehouse_id", "product_id"], F.floor(F.col("seq") / PIECE)
    changes = prev_value(read_stock_events(events, folder), stock, ["seq"], "out", piece, "was_out")
    # What remains alternates: out of stock, back in stock, out again.
    checkpoint_root(events.sparkSession)
    turns = (changes.where(F.col("out") != F.coalesce("was_out", F.lit(False)))
             .withColumn("begins", F.col("out").cast("int")).checkpoint())
    numbered = running_total(turns, stock, ["seq"], "begins", piece, "outage_no")
    return (next_value(numbered, stock, ["seq"], "change_ts", piece, "ended_at").where("out")
            .select(*stock, F.col("outage_no").cast("int").alias("outage_no"), F.col("change_ts").alias("started_at"), "ended_at"))
