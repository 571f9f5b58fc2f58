"""Text outputs of the results: client reports, lookup display and the
tab-separated key/value exchange format between batch jobs and the result store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.record import composite_key
from tarmac.functions.rounding import two_decimals_text, zero_padded_value
from tarmac.functions.text import decode_ranked, display_label, encode_ranked, right_aligned
from tarmac.operators.rank import collect_ranked

TITLE = {
    "q21": "Top Carriers for {x}",
    "q22": "Top Destinations for {x}",
    "q23": "Top Carriers for route {x} -> {y}",
}
NOTHING_FOUND = "Nothing found"


def report_lines(top_airports: DataFrame, best_carriers: DataFrame,
                 weekday_delay: DataFrame) -> DataFrame:
    """report, line_no, text for the q11, q12 and q13 client reports, in result order."""
    q11 = top_airports.select(
        F.lit("q11").alias("report"), F.col("rank").cast("int").alias("line_no"),
        F.concat(right_aligned("airport", 4), F.lit(": "), F.format_string("%8d", "flights"))
        .alias("text"))
    q12 = best_carriers.select(
        F.lit("q12").alias("report"), F.col("rank").cast("int").alias("line_no"),
        F.concat(right_aligned("carrier", 8), F.lit(": "), zero_padded_value("mean_delay"))
        .alias("text"))
    q13 = weekday_delay.select(
        F.lit("q13").alias("report"),
        # weekday_delay holds at most n rows, so one ordered window over it stays small.
        F.row_number().over(Window.orderBy("day_of_week")).cast("int").alias("line_no"),
        F.concat(F.format_string("%4d", "day_of_week"), F.lit(": "),
                 zero_padded_value("mean_delay")).alias("text"))
    return q11.unionByName(q12).unionByName(q13)


def lookup_display_lines(parsed: DataFrame, answers: dict[str, DataFrame]) -> DataFrame:
    """request_id, line_no, text printed by the client for q21, q22 and q23 requests.

    ``answers`` maps a task to its answer rows (request_id, rank, member, mean_delay).
    A request without answers, or not ok, prints one line ``Nothing found``.
    """
    items = None
    for task, df in answers.items():
        part = df.select("request_id", "rank", F.col(df.columns[2]).alias("member"), "mean_delay")
        items = part if items is None else items.unionByName(part)
    reqs = parsed.where(F.col("task").isin(*TITLE))
    answered = items.select("request_id").distinct()
    title = (F.when(F.col("task") == "q21", F.concat(F.lit("Top Carriers for "), F.col("x")))
             .when(F.col("task") == "q22", F.concat(F.lit("Top Destinations for "), F.col("x")))
             .otherwise(F.concat(F.lit("Top Carriers for route "), F.col("x"), F.lit(" -> "),
                                 F.col("y"))))
    titles = (reqs.join(answered, "request_id", "left_semi")
              .select("request_id", F.lit(1).alias("line_no"), title.alias("text")))
    nothing = (reqs.join(answered, "request_id", "left_anti")
               .select("request_id", F.lit(1).alias("line_no"), F.lit(NOTHING_FOUND).alias("text")))
    lines = items.select(
        "request_id", (F.col("rank") + 1).cast("int").alias("line_no"),
        F.concat(display_label("member"), F.lit(" "), two_decimals_text("mean_delay")).alias("text"))
    return titles.unionByName(nothing).unionByName(lines)


def _numbered(requests: DataFrame, lines: Column) -> DataFrame:
    """request_id, line_no, text: one row per element of the array ``lines``."""
    return (requests.select("request_id", F.posexplode(lines).alias("pos", "text"))
            .select("request_id", (F.col("pos") + 1).alias("line_no"), "text"))


def route_delay_lines(requests: DataFrame, means: DataFrame) -> DataFrame:
    """What the client prints for each route request (x, y) from the route means."""
    answered = requests.join(means.select(F.col("origin").alias("x"), F.col("dest").alias("y"), "mean_delay"),
                             ["x", "y"], "left")
    title = F.concat(F.lit("Mean Arrival Delay for route "), F.col("x"), F.lit(" -> "), F.col("y"))
    return _numbered(answered, F.when(F.col("mean_delay").isNull(), F.array(F.lit(NOTHING_FOUND)))
                     .otherwise(F.array(title, two_decimals_text("mean_delay"))))


def itinerary_lines(answered: DataFrame) -> DataFrame:
    """What the client prints for each itinerary: one line per leg, ``Not found`` for a missing one."""
    def leg(a: str, b: str, date: str, n: int) -> Column:
        time = right_aligned(f"leg{n}_dep_time", 4)
        text = F.concat(F.col(a), F.lit("->"), F.col(b), F.lit(" date "), F.col(date).cast("string"),
                        F.lit(" time "), time, F.lit(", Delay "), F.col(f"leg{n}_delay").cast("string"))
        return F.coalesce(text, F.lit("Not found"))
    return _numbered(answered, F.array(leg("x", "y", "flight_date", 1), leg("y", "z", "leg2_date", 2)))


def unanswerable_lines(rejected: DataFrame) -> DataFrame:
    """The single line printed for a request that could not be understood."""
    return _numbered(rejected, F.array(F.lit(NOTHING_FOUND)))


def ranked_values(ranking: DataFrame, group: list[str], member: str, task: str) -> DataFrame:
    """task, result_key, result_value: a group's items ``NAME=V`` best first."""
    lists = collect_ranked(ranking, group, "rank", [member, "mean_delay"], "items")
    key = composite_key(*group)
    return lists.select(F.lit(task).alias("task"), key.alias("result_key"),
                        encode_ranked("items", member, "mean_delay").alias("result_value"))


def scalar_values(means: DataFrame, group: list[str], task: str) -> DataFrame:
    key = composite_key(*group)
    return means.select(F.lit(task).alias("task"), key.alias("result_key"),
                        two_decimals_text("mean_delay").alias("result_value"))


def write_kv_text(published: DataFrame, root: str) -> None:
    """Replace each published task's folder ``root/task=<task>`` with ``key<TAB>value`` lines.

    One write for all tasks; dynamic partition overwrite replaces exactly the task
    folders present and leaves other tasks' folders alone.
    """
    (published.select("task", F.concat("result_key", F.lit("\t"), "result_value").alias("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("task").text(root))


def parse_kv_lines(lines: DataFrame, task_col: str = "task") -> DataFrame:
    """task, result_key, rank, member, value from published ``key value`` lines.

    A line splits at its first run of white space only. q21 to q23 values hold
    ranked ``NAME=V`` items; a q24 value is one number (rank 1, no member).
    """
    kv = lines.select(task_col, F.split(F.col("value"), r"\s+", 2).alias("kv"))
    kv = kv.select(task_col, F.get("kv", 0).alias("result_key"), F.get("kv", 1).alias("v"))
    scalar = (kv.where(F.col(task_col) == "q24")
              .select(task_col, "result_key", F.lit(1).alias("rank"),
                      F.lit(None).cast("string").alias("member"),
                      F.col("v").try_cast("double").alias("value")))
    ranked = (kv.where(F.col(task_col) != "q24")
              .select(task_col, "result_key", F.explode(decode_ranked("v")).alias("it"))
              .select(task_col, "result_key", F.col("it.rank").alias("rank"),
                      F.col("it.member").alias("member"), F.col("it.value").alias("value")))
    return ranked.unionByName(scalar)
