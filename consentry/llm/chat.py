"""Turn trees of replies into conversations to train on.

Messages may have several replies, so a thread is a tree.  Its root-to-leaf
paths are found by self-joins that double the distance they look up each time
(a path of a thousand turns takes ten), the paths of each tree are ranked by
the mean score of their messages, and each chosen path becomes one conversation
in a template that marks turns.  Control strings inside texts are escaped, so a
message can neither end its turn nor speak for another role, and the messages
can be read back exactly.  Everything runs in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consentry.llm.storage import stored

START, BODY, END = "<|im_start|>", "<|im_body|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Break up every control mark: no ``<|`` is left in the result."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """For k = 0, 1, ...: the nodes with an ancestor 2**k steps up and that
    ancestor; and for each node whose way to the root is known, the score and
    number of the nodes on it.  Only nodes still on their way are looked up
    again, so one deep tree costs no work on the others.  Nodes that answer
    each other in a circle never arrive."""
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    step = stored(nodes.join(known, ["tree", "parent"], "left")
                  .select("tree", "node", F.when(F.col("known"), F.col("parent")).alias("up"),
                          F.col("score").alias("gain"), F.lit(1).cast("long").alias("steps")), "climb")
    levels, arrived, total = [step.where("up IS NOT NULL")], step.where("up IS NULL"), step.count()
    while 2 ** (len(levels) - 1) <= total and not levels[-1].isEmpty():
        above = levels[-1].unionAll(arrived).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("next"),
            F.col("gain").alias("more"), F.col("steps").alias("further"))
        step = stored(levels[-1].join(above, ["tree", "up"])
                      .select("tree", "node", F.col("next").alias("up"), (F.col("gain") + F.col("more")).alias("gain"),
                              (F.col("steps") + F.col("further")).alias("steps")), "climb")
        levels.append(step.where("up IS NOT NULL"))
        arrived = arrived.unionAll(step.where("up IS NULL"))
    return levels[:-1], arrived


def reply_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """The best root-to-leaf paths of each tree, one row (tree, leaf, rank,
    from_leaf, node) per message on a path.

    ``messages``: tree, node (unique in its tree), parent (NULL or unknown: a
    root) and score.  Paths rank by mean score, then by the smaller leaf; the
    first ``keep`` stay.
    """
    nodes = messages.select("tree", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    levels, arrived = _climb(nodes)
    leaves = (arrived
              .join(nodes.select("tree", F.col("parent").alias("node")).distinct(), ["tree", "node"], "left_anti"))
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("gain") / F.col("steps")), "node")
    paths = (leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= keep)
             .select("tree", F.col("node").alias("leaf"), "rank", F.lit(0).cast("long").alias("from_leaf"), "node"))
    for k, level in reversed(list(enumerate(levels))):
        # Each message so far brings in the one 2**k steps further up, long steps
        # first: rows then multiply only in the last rounds.
        both = F.array(F.struct("from_leaf", "node"),
                       F.struct((F.col("from_leaf") + 2 ** k).alias("from_leaf"), F.col("up").alias("node")))
        paths = (paths.join(level.select("tree", "node", "up"), ["tree", "node"], "left")
                 .select("tree", "leaf", "rank", F.inline(both)).where("node IS NOT NULL"))
    return paths


def format_paths(messages: DataFrame, keep: int = 1) -> DataFrame:
    """One row per chosen path: tree, leaf, rank, the formatted conversation and
    its ``segments``, whose texts joined are the conversation and whose flag
    ``trained`` marks the texts of the role to learn from (the loss mask)."""
    turns = reply_paths(messages, keep).join(
        messages.select("tree", "node", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")), ["tree", "node"])
    turn = F.struct((-F.col("from_leaf")).alias("at"), "role", "text")
    joined = turns.groupBy("tree", "leaf", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text, trained=False):
        trained = F.lit(trained) if isinstance(trained, bool) else trained
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(START), escape(t["role"]), F.lit(BODY))),
        segment(escape(t["text"]), t["role"] == TRAINED_ROLE),
        segment(F.lit(END + "\n")))))
    return (joined.withColumn("segments", segments)
            .withColumn("formatted", F.array_join(F.col("segments.text"), "")).drop("turns"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, unescaped."""
    turns = F.slice(F.split(formatted, "<\\|im_start\\|>", -1), 2, F.length(formatted) + 1)

    def turn(part):
        role_text = F.split(part, "<\\|im_body\\|>", 2)
        text = role_text[1]
        return F.struct(unescape(role_text[0]).alias("role"),
                        unescape(F.left(text, F.length(text) - len(END) - 1)).alias("text"))

    return F.transform(turns, turn)


def as_trees(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations, each answering the one before it.

    Rows go by turn (those without one last), then role and text, so repeated
    turns have a defined place.  The tree is a struct around conv_id, which is
    never NULL itself: rows without a conversation form one of their own."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    node = F.row_number().over(order)
    return (conversations.select("conv_id", "role", "text", node.alias("node"))
            .select(F.struct("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"),
                    F.lit(0.0).alias("score"), "role", "text"))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what its formatted text holds: the
    number and a digest of the turns read back, and size and digest of the text
    to learn from.  No rows give no conversations."""
    done = format_paths(as_trees(conversations))
    turns = F.transform(read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]),
                                       lambda s: unescape(s["text"])), "")
    return (done.withColumn("turns", turns).withColumn("learned", learned)
            .select(F.col("tree.conv_id"), F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
