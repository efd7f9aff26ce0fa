"""Format conversations as training windows under a token budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Tokens that the marks of a turn take.
MARK_TOKENS = 3
#: Turn numbers over which one task sums tokens up.
STRETCH_TURNS = 512


def escaped(text: Column) -> Column:
    """Text in which no control string can occur: each ``<|`` gets a backslash between.

    Whatever backslashes stood there already stay, so ``unescaped`` takes exactly
    one away again.
    """
    return F.regexp_replace(text, "<(\\\\*)\\|", "<\\\\$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, "<\\\\(\\\\*)\\|", "<$1|")


def token_estimate(text: Column) -> Column:
    """Tokens a byte-pair vocabulary would need, estimated as a third of the UTF-8 bytes."""
    return F.ceil(F.octet_length(text) / 3)


def _formatted(turn: Column) -> Column:
    return F.concat(F.lit(BEGIN), escaped(turn["role"]), F.lit(MIDDLE), escaped(turn["text"]), F.lit(END))


def _loss_spans(repeated: Column, fresh: Column) -> Column:
    """Code-point bounds, within the formatted window, of the assistant texts among its fresh turns."""
    before = F.aggregate(repeated, F.lit(0), lambda at, t: at + F.length(_formatted(t)))
    start = F.struct(before.alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(escaped(turn["role"])) + len(BEGIN + MIDDLE)
        end = begin + F.length(escaped(turn["text"]))
        span = F.struct(begin.alias("start"), end.alias("end"))
        spans = F.when(turn["role"] == "assistant", F.array_append(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(fresh, start, add, lambda state: state["spans"])


def _prefix_sums(rows: DataFrame, budget: int, history: int) -> tuple[DataFrame, DataFrame]:
    """The rows with the tokens before each (``start``), and per conversation its ``total``, ``room`` and opening ``system`` turn.

    Sums run within stretches of turn numbers and go on from those of earlier
    stretches, so that one huge conversation is many tasks' work.
    """
    number = F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62)))
    rows = rows.withColumns({"number": number, "stretch": F.floor(number / STRETCH_TURNS)})
    sizes = rows.groupBy("conv", "stretch").agg(
        F.sum("tokens").alias("size"), F.min("number").alias("first"), F.min(F.when(F.col("role") < "system", F.col("number"))).alias("lower")
    )
    systems = rows.where("role = 'system'").groupBy("conv").agg(F.min(F.struct("number", "text", "tokens")).alias("system"))
    convs = sizes.groupBy("conv").agg(F.sum("size").alias("total"), F.min("first").alias("first"), F.min("lower").alias("lower")).join(systems, "conv", "left")
    opens = (F.col("system.number") == F.col("first")) & (F.col("lower").isNull() | (F.col("lower") > F.col("first")))
    convs = convs.select("conv", "total", F.when(opens, F.col("system")).alias("system"))
    room = F.greatest(F.lit(budget - history) - F.coalesce("system.tokens", F.lit(0)), F.lit(budget // 4)).cast("long")
    convs = convs.withColumn("room", room)
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.select("conv", "stretch", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")).join(convs.select("conv", "room"), "conv")
    within = Window.partitionBy("conv", "stretch").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.join(places, ["conv", "stretch"])
    return placed.withColumn("start", F.col("before") + F.sum("tokens").over(within) - F.col("tokens")), convs


def chat_windows(
    turns: DataFrame, id_column: str = "conv_id", budget: int = 2048, history: int = 256
) -> DataFrame:
    """Cut conversations into windows of whole turns that fit a token budget.

    The prefix sum of turn tokens places each turn in a cell of the room that a
    window has for new turns. Only the last turn of a cell can reach beyond it; if
    the cell is over-full with that turn, it gets a window of its own. So no window
    exceeds ``budget`` unless a single turn, or the system turn, is longer than its
    share; such turns are kept whole.

    Each window starts with the conversation's opening system turn and the latest
    ``history`` tokens of whole turns before it. These are repeated turns: only
    assistant texts that are new in a window are in its ``loss`` spans, so every
    one of them is learned from once.

    Turns are ordered by ``turn`` (null first), then role and text. Null roles and
    texts count as empty, a null id is a conversation like any other, and repeated
    rows are repeated turns. An empty table gives an empty result.

    Returns the id, ``window`` (ascending, with gaps), ``formatted``, ``n_repeated``
    turns at its start, ``n_turns`` new ones, ``n_tokens`` and ``loss`` (code-point
    spans).
    """
    if not 0 <= history <= budget // 4:
        raise ValueError("history may take a quarter of the budget at most")
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    # The id is wrapped, as a struct with a null in it is a join key like any other.
    rows = turns.select(F.struct(F.col(id_column).alias("id")).alias("conv"), "turn", role, text)
    rows = rows.withColumn("tokens", (token_estimate(F.col("text")) + token_estimate(F.col("role")) + MARK_TOKENS).cast("long"))
    rows, convs = _prefix_sums(rows, budget, history)
    cell = F.floor(F.col("start") / F.col("room"))
    # Turns near the end of a cell may be repeated in the next one, and the system turn (at -1) in all.
    near = F.col("start") >= (cell + 1) * F.col("room") - history
    rows = rows.select("conv", "room", F.explode(F.when(near, F.array(cell, cell + 1)).otherwise(F.array(cell))).alias("cell"), "start", "role", "text", "tokens")
    cells = F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / F.col("room")))
    systems = convs.where("system is not null").select(
        "conv", "room", F.explode(cells).alias("cell"), F.lit(-1).cast("long").alias("start"), F.lit("system").alias("role"), "system.text", "system.tokens"
    )
    held = rows.unionByName(systems).groupBy("conv", "cell").agg(
        F.first("room").alias("room"), F.array_sort(F.collect_list(F.struct("start", "role", "text", "tokens"))).alias("turns")
    )
    tokens = lambda turns: F.aggregate(turns, F.lit(0).cast("long"), lambda sum_, t: sum_ + t["tokens"])
    held = held.withColumn("own", F.filter("turns", lambda t: t["start"] >= F.col("cell") * F.col("room"))).where(F.size("own") > 0)
    n = F.size("own")
    split = F.array(F.slice("own", F.lit(1), n - 1), F.slice("own", n, F.lit(1)))
    windows = held.select("conv", "cell", "turns", F.posexplode(F.when((n > 1) & (tokens(F.col("own")) > F.col("room")), split).otherwise(F.array("own"))).alias("part", "fresh"))
    first = F.col("fresh")[0]["start"]
    system = F.col("turns")[0]["start"] == -1
    recent = lambda t: (t["start"] >= first - history) & (t["start"] < first) & ((t["start"] > 0) | ~system)
    windows = windows.withColumn("repeated", F.filter("turns", lambda t: (first > 0) & ((t["start"] == -1) | recent(t))))
    everything = F.concat("repeated", "fresh")
    return windows.select(
        F.col("conv.id").alias(id_column),
        (2 * F.col("cell") + F.col("part")).alias("window"),
        F.array_join(F.transform(everything, _formatted), "").alias("formatted"),
        F.size("repeated").alias("n_repeated"),
        F.size("fresh").alias("n_turns"),
        tokens(everything).alias("n_tokens"),
        _loss_spans(F.col("repeated"), F.col("fresh")).alias("loss"),
    )


def read_back(windows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Recover each conversation from its formatted windows and digest it.

    ``turns_sha256`` covers role, line end, text, line end of every turn;
    ``loss_sha256`` the texts under the loss mask. Both are read from ``formatted``
    alone, so they prove that formatting lost nothing. A digest needs its whole
    conversation as one value.
    """
    pieces = F.split("formatted", "<\\|im_end\\|>")
    fresh = F.slice(pieces, F.col("n_repeated") + 1, F.col("n_turns"))
    turn = F.transform(
        fresh,
        lambda piece: F.concat(
            unescaped(F.substring_index(F.substr(piece, F.lit(len(BEGIN) + 1)), MIDDLE, 1)), F.lit("\n"), unescaped(F.substring_index(piece, MIDDLE, -1)), F.lit("\n")
        ),
    )
    learned = F.transform("loss", lambda span: unescaped(F.substr(F.col("formatted"), span["start"] + 1, span["end"] - span["start"])))
    parts = windows.select(
        id_column, "n_turns", F.length("formatted").alias("chars"),
        F.struct("window", F.array_join(turn, "").alias("turns"), F.array_join(learned, "").alias("loss")).alias("part"),
    )
    whole = parts.groupBy(id_column).agg(
        F.sum("n_turns").alias("n_turns"), F.sum("chars").cast("long").alias("formatted_chars"), F.array_sort(F.collect_list("part")).alias("parts")
    )
    turns, loss = F.array_join("parts.turns", ""), F.array_join("parts.loss", "")
    return whole.select(
        id_column, "n_turns", F.sha2(turns, 256).alias("turns_sha256"), F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), "formatted_chars",
    )
