"""Weather code descriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import integer_value

# Description of a code that the code table does not list.
UNDEFINED_WEATHER = "UNDEFINED WEATHER CODE"


def describe_weather_codes(df: DataFrame, code_text: str, codes: DataFrame, out: str) -> DataFrame:
    """Add column `out`: the description of the integer in `code_text`, or the undefined text.

    The code table is a fixed list of a few dozen codes, so it is broadcast; the
    lookup never shuffles the readings.
    """
    table = F.broadcast(
        codes.select(F.col("code").cast("int").alias("_wc_code"), F.col("description").alias("_wc_desc"))
    )
    keyed = df.withColumn("_wc_key", integer_value(F.col(code_text), "int"))
    joined = keyed.join(table, keyed["_wc_key"] == table["_wc_code"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_wc_desc"), F.lit(UNDEFINED_WEATHER))).drop(
        "_wc_key", "_wc_code", "_wc_desc"
    )
