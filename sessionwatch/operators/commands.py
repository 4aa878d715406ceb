"""Scenario scripts and console input: what the client would execute.

A client reads typed lines; ``load <path>`` runs a script file's lines in
place, depth-first, and files may load other files.  Here that
interpretation is a set of joins over tables of lines rather than a loop:
script lines are classified with column expressions, nested loads are
expanded one nesting level per join (bounded by a maximum depth), and
commands are numbered by sorting on their position path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionwatch.functions.columns import is_finite
from sessionwatch.operators.ordered import ordered_index

MAX_DEPTH = 8

# A decimal number: optional sign, digits with optional fraction or a bare
# fraction, optional exponent.  ASCII digits only.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _number(tok: Column) -> Column:
    v = tok.try_cast("double")
    return F.when(tok.rlike(DECIMAL) & is_finite(v), v)


def classify_lines(lines: DataFrame, text: str = "line") -> DataFrame:
    """Add verb, distance, direction, target and status to each line.

    One trailing carriage return is removed; tokens are runs of characters
    other than space and tab.  Status: 'blank' (no tokens), 'ok',
    'invalid' (a move without two finite decimal numbers, a load without a
    target) or 'ignored' (an unknown verb).  Verbs are case-sensitive and
    extra tokens are ignored.
    """
    body = F.regexp_replace(F.col(text), r"\r\z", "")
    stripped = F.regexp_replace(body, r"^[ \t]+|[ \t]+\z", "")
    tokens = F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, r"[ \t]+"))
    verb, a1, a2 = F.get(tokens, 0), F.get(tokens, 1), F.get(tokens, 2)
    dist, dirn = _number(a1), _number(a2)
    move_ok = dist.isNotNull() & dirn.isNotNull()
    status = (F.when(F.size(tokens) == 0, F.lit("blank"))
              .when(verb == "move", F.when(move_ok, F.lit("ok")).otherwise(F.lit("invalid")))
              .when(verb == "load", F.when(a1.isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")))
              .when(verb.isin("current", "q"), F.lit("ok"))
              .otherwise(F.lit("ignored")))
    return (lines
            .withColumn("verb", verb)
            .withColumn("distance", F.when((verb == "move") & move_ok, dist))
            .withColumn("direction", F.when((verb == "move") & move_ok, dirn))
            .withColumn("target", F.when(verb == "load", a1))
            .withColumn("status", status))


def script_class(path: Column) -> Column:
    """The folder that directly holds a script (the part before its last '/')."""
    return F.regexp_extract(path, r"([^/]*)/[^/]*\z", 1)


def command_lineage(spark: SparkSession, console: DataFrame, scripts: DataFrame,
                    max_depth: int = MAX_DEPTH) -> DataFrame:
    """Expand typed lines and nested loads into numbered commands per session.

    Every command carries ``_key``, the array of line numbers from the typed
    line down to it; sorting by it is depth-first execution order.  A load
    expands when its target is a script path not already open above it and
    the children stay within ``max_depth``; otherwise its status becomes
    'missing', 'cycle' or 'too_deep'.  Each level is one join with the
    scripts table and is checkpointed, so the plan does not grow with depth.
    """
    lines = classify_lines(scripts).select(
        F.col("path").alias("_src"), F.col("line_no").alias("_ln"), "verb", "distance", "direction",
        "target", "status")
    paths = scripts.select(F.col("path").alias("_p")).distinct().withColumn("_exists", F.lit(True))

    typed = classify_lines(console).select(
        "sessionID", F.array(F.col("line_no")).alias("_key"), F.array().cast("array<string>").alias("_open"),
        F.lit(0).alias("depth"), F.lit(None).cast("string").alias("source_path"),
        F.col("line_no").alias("line_no"), "verb", "distance", "direction", "target", "status")

    def resolve(level: DataFrame) -> DataFrame:
        """Settle each load's status and mark the loads that expand."""
        j = level.join(paths, level["target"] == paths["_p"], "left").drop("_p")
        is_load = (F.col("verb") == "load") & (F.col("status") == "ok")
        status = (F.when(is_load & F.col("_exists").isNull(), F.lit("missing"))
                  .when(is_load & F.array_contains("_open", F.col("target")), F.lit("cycle"))
                  .when(is_load & (F.col("depth") >= max_depth), F.lit("too_deep"))
                  .otherwise(F.col("status")))
        return (j.withColumn("status", status)
                .withColumn("_expand", is_load & (F.col("status") == "ok")).drop("_exists"))

    level = resolve(typed)
    done = []
    for _ in range(max_depth + 1):
        level = level.checkpoint()
        done.append(level.drop("_expand"))
        loads = level.where("_expand")
        if loads.isEmpty():
            break
        children = loads.select("sessionID", "_key", "_open", "depth", F.col("target").alias("_t")).join(
            lines, F.col("_t") == F.col("_src")).select(
            "sessionID", F.concat("_key", F.array(F.col("_ln"))).alias("_key"),
            F.concat("_open", F.array(F.col("_src"))).alias("_open"),
            (F.col("depth") + 1).alias("depth"), F.col("_src").alias("source_path"),
            F.col("_ln").alias("line_no"), "verb", "distance", "direction", "target", "status")
        level = resolve(children)
    allrows = done[0]
    for d in done[1:]:
        allrows = allrows.unionByName(d)
    # The typed line that opened a file sits in the file's _open list too, so
    # a file that loads itself is caught as a cycle.
    numbered = ordered_index(allrows, ["sessionID"], [F.col("_key")], name="command_id")
    # A q ends the session after taking its id.
    first_q = (numbered.where((F.col("verb") == "q") & (F.col("status") == "ok"))
               .groupBy("sessionID").agg(F.min("command_id").alias("_q")))
    kept = (numbered.join(first_q, "sessionID", "left")
            .where(F.col("_q").isNull() | (F.col("command_id") <= F.col("_q"))).drop("_q"))
    parents = kept.where(F.col("verb") == "load").select(
        "sessionID", F.col("_key").alias("_pkey"), F.col("command_id").alias("_pid"))
    with_parent = kept.withColumn("_pkey", F.slice("_key", 1, F.size("_key") - 1)).join(
        parents, ["sessionID", "_pkey"], "left")
    parent_id = F.when(F.col("depth") == 0, F.col("command_id") - 1).otherwise(F.col("_pid"))
    return with_parent.select(
        "sessionID", F.col("command_id").cast("int"), parent_id.cast("int").alias("parent_id"),
        F.col("depth").cast("int"), "source_path", F.col("line_no").cast("int"), "verb", "distance",
        "direction", "target", "status")


def running_total(df: DataFrame, group: str, position: str, value: str, name: str,
                  chunk: int = 1 << 16) -> DataFrame:
    """Cumulative sum of ``value`` in ``position`` order (1, 2, 3, ...) per group.

    The sum runs inside chunks of ``chunk`` consecutive positions; each chunk
    adds the totals of the chunks before it, taken from a per-chunk summary.
    A very long group is thus spread over many tasks.
    """
    c = df.withColumn("_chunk", F.floor((F.col(position) - 1) / chunk).cast("long"))
    w = Window.partitionBy(group, "_chunk").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    inner = c.withColumn("_local", F.sum(value).over(w))
    totals = c.groupBy(group, "_chunk").agg(F.sum(value).alias("_t"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_off", F.coalesce(F.sum("_t").over(before), F.lit(0))).drop("_t")
    return (inner.join(offsets, [group, "_chunk"])
            .withColumn(name, F.col("_local") + F.col("_off")).drop("_chunk", "_local", "_off"))


def call_counter(lineage: DataFrame) -> DataFrame:
    """The client's call counter after each command.

    Starts at 1; each command adds 1, an ok 'current' or a load with a
    target (any status but invalid) 1 more, an ok move 2 more.
    """
    ok = F.col("status") == "ok"
    cost = (F.lit(1)
            + F.when(((F.col("verb") == "current") & ok)
                     | ((F.col("verb") == "load") & (F.col("status") != "invalid")), 1).otherwise(0)
            + F.when((F.col("verb") == "move") & ok, 2).otherwise(0))
    c = running_total(lineage.withColumn("_cost", cost.cast("long")), "sessionID", "command_id", "_cost", "_sum")
    depth = (F.col("_sum") + 1).cast("long")
    ok_move = (F.col("verb") == "move") & ok
    return c.select("sessionID", "command_id", depth.alias("call_depth"),
                    F.when(ok_move, depth - 1).alias("point1_depth"),
                    F.when(ok_move, depth).alias("point2_depth"))


def session_map_from_commands(lineage: DataFrame) -> DataFrame:
    """One map row per load command with a target: its last two path parts."""
    t = F.col("target")
    last_two = F.when(F.instr(t, "/") > 0, F.substring_index(t, "/", -2)).otherwise(F.concat(F.lit("/"), t))
    return (lineage.where((F.col("verb") == "load") & t.isNotNull())
            .select("sessionID", "command_id", last_two.alias("filename")))


def script_class_inventory(classified: DataFrame) -> DataFrame:
    s, v = F.col("status"), F.col("verb")
    return classified.withColumn("class", script_class(F.col("path"))).groupBy("class").agg(
        F.count_distinct("path").alias("scripts"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if((v == "move") & (s == "ok")).alias("ok_moves"),
        F.count_if(s == "invalid").alias("invalid"),
        F.count_if(s == "ignored").alias("ignored"),
        F.count_if(s == "blank").alias("blank"),
        F.count_if((v == "load") & (s == "ok")).alias("loads"),
        F.count_if((v == "current") & (s == "ok")).alias("currents"),
        F.count_if((v == "q") & (s == "ok")).alias("quits"))


def requested_move_stats(classified: DataFrame) -> DataFrame:
    from sessionwatch.operators.ordered import exact_quantiles
    moves = (classified.where((F.col("verb") == "move") & (F.col("status") == "ok"))
             .withColumn("class", script_class(F.col("path"))))
    d = F.col("distance")
    stats = moves.groupBy("class").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(d < 0).alias("negative"),
        F.count_if(d == 0).alias("zero"), F.count_if(d > 100).alias("beyond_arena"),
        F.min(d).alias("min_distance"), F.max(d).alias("max_distance"))
    med = exact_quantiles(moves, ["class"], "distance", {"median_distance": 0.5})
    return stats.join(med, "class").select("class", "moves", "negative", "zero", "beyond_arena", "min_distance",
                                           "median_distance", "max_distance")


def console_session_summary(lineage: DataFrame) -> DataFrame:
    s, v = F.col("status"), F.col("verb")
    per = lineage.groupBy("sessionID").agg(
        F.count(F.lit(1)).alias("commands"),
        F.count_if((v == "move") & (s == "ok")).alias("ok_moves"),
        F.count_if(s == "invalid").alias("invalid"),
        F.count_if(s == "ignored").alias("ignored"),
        F.count_if(s == "missing").alias("missing_loads"),
        F.count_if(s.isin("cycle", "too_deep")).alias("cycles"),
        F.max("depth").alias("max_depth"),
        F.max_by(F.struct(v.alias("v"), s.alias("s")), F.col("command_id")).alias("_last"))
    ended = F.coalesce((F.col("_last.v") == "q") & (F.col("_last.s") == "ok"), F.lit(False))
    return per.select("sessionID", "commands", "ok_moves", "invalid", "ignored", "missing_loads", "cycles",
                      F.col("max_depth").cast("int"), ended.alias("ended_by_q"))


def unscored_commands(lineage: DataFrame) -> DataFrame:
    not_scored = ~((F.col("verb") == "move") & (F.col("status") == "ok"))
    cls = F.when(F.col("source_path").isNotNull(), script_class(F.col("source_path")))
    return (lineage.where(not_scored).withColumn("class", cls)
            .groupBy("class", "status", "verb").agg(F.count(F.lit(1)).alias("commands")))


def _trimmed(edges: DataFrame) -> DataFrame:
    """Drop load edges that no cycle can use.

    A file that nothing loads, or that loads nothing, lies on no cycle.  Its
    edges go, which may leave others without a neighbour, until all files left
    have both.  Without cycles nothing is left.
    """
    edges = edges.checkpoint()
    before, left = None, edges.count()
    while left and left != before:
        loaded = edges.select(F.col("_to").alias("_from"))
        loading = edges.select(F.col("_from").alias("_to"))
        edges = edges.join(loaded, "_from", "left_semi").join(loading, "_to", "left_semi").checkpoint()
        before, left = left, edges.count()
    return edges


def load_issues(classified: DataFrame) -> DataFrame:
    """Load lines pointing at a missing file, at their own file, or into a cycle.

    A load from file p to file t is on a cycle when t reaches p through ok
    loads.  Loads outside any cycle are trimmed first, so scripts without
    cycles need no search.  For the rest, a frontier of (load, file) pairs is
    joined with the load edges until no new file is reached; each round is
    checkpointed, and no pair is visited twice.
    """
    loads = classified.where((F.col("verb") == "load") & (F.col("status") == "ok")).select(
        "path", "line_no", "target")
    paths = classified.select(F.col("path").alias("_p")).distinct()
    j = loads.join(paths, F.col("target") == F.col("_p"), "left")
    base = j.withColumn("issue", F.when(F.col("_p").isNull(), F.lit("missing"))
                        .when(F.col("target") == F.col("path"), F.lit("self"))).drop("_p")
    edges = _trimmed(base.where(F.col("issue").isNull())
                     .select(F.col("path").alias("_from"), F.col("target").alias("_to")).distinct())
    # Every load that is left: find whether its target reaches its file.
    frontier = edges.select(F.col("_from").alias("path"), F.col("_to").alias("target"), F.col("_to").alias("_node"))
    visited = frontier
    cyclic = frontier.where(F.lit(False)).select("path", "target")
    while not frontier.isEmpty():
        frontier = (frontier.where(F.col("_node") != F.col("path"))
                    .join(edges, F.col("_node") == F.col("_from"))
                    .select("path", "target", F.col("_to").alias("_node")).distinct()
                    .join(visited, ["path", "target", "_node"], "left_anti")).checkpoint()
        cyclic = cyclic.unionByName(frontier.where(F.col("_node") == F.col("path")).select("path", "target"))
        visited = visited.unionByName(frontier).checkpoint()
    cyc = cyclic.distinct().withColumn("_cyc", F.lit(True))
    out = base.join(cyc, ["path", "target"], "left")
    issue = F.coalesce(F.col("issue"), F.when(F.col("_cyc"), F.lit("cycle")))
    return out.select("path", "line_no", "target", issue.alias("issue")).where(F.col("issue").isNotNull())
