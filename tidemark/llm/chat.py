"""Chat formatting of conversations with typed content parts.

A message's content is a list of parts: text, image, audio or document. Each part
is visited in order. Text is kept, with control strings escaped so that no text
can pose as a turn, not even one spread over several parts; the others become placeholders, and what they stood for goes
to a list of attachments with the tokens that each will take up.

A formatted conversation is a list of segments, each with a flag that says whether
it is under the loss mask. Only what assistants wrote is. Everything here is built
from Spark's own functions.

Defined results: a null text, role or list of parts counts as empty. Messages are
ordered by turn (null first), then role and content; repeated messages stay. A
conversation is one string in the end, so its messages have to meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: Tokens that a placeholder takes up if the part doesn't say.
TOKENS = {"image": 576, "audio": 750, "document": 1024}
PARTS = "array<struct<kind: string, text: string, uri: string, tokens: bigint>>"


def escape(text: Column) -> Column:
    """Put a backslash into every `<|`; one more where there are some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The content of a message that is plain text."""
    part = F.struct(
        F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("uri"), F.lit(None).cast("long").alias("tokens")
    )
    return F.array(part).cast(PARTS)


def joined_texts(parts: Column) -> Column:
    """The parts with neighbouring texts made one, so that no control string can hide in the seam between them."""

    def text(part: Column) -> Column:
        return F.coalesce(part["text"], F.lit(""))

    def add(done: Column, part: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        both = last.withField("text", F.concat(text(last), text(part)))
        apart = (F.size(done) == 0) | part["kind"].isin(*TOKENS) | last["kind"].isin(*TOKENS)
        return F.when(apart, F.concat(done, F.array(part))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(both)))

    return F.when(F.size(parts) < 2, parts).otherwise(F.aggregate(parts, F.array().cast(PARTS), add))


def _visited(part: Column) -> Column:
    """What stands in the conversation for a part."""
    return F.when(part["kind"].isin(*TOKENS), F.concat(F.lit("<|"), part["kind"], F.lit("|>"))).otherwise(
        escape(F.coalesce(part["text"], F.lit("")))
    )


def _expanded(part: Column) -> Column:
    """An attachment with its number of tokens."""
    usual = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in TOKENS.items()])
    return F.struct(part["kind"].alias("kind"), part["uri"].alias("uri"), F.coalesce(part["tokens"], usual).alias("tokens"))


def formatted(messages: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: `segments`, `attachments` in order, and the tokens those take up.

    `messages` has the key, turn, role and parts.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.coalesce(F.col("parts"), F.array().cast(PARTS))
    message = F.struct("turn", role.alias("role"), parts.alias("parts"))
    turns = messages.groupBy(F.col(f"`{key}`").alias("key")).agg(F.sort_array(F.collect_list(message)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(turn: Column) -> Column:
        return F.array(
            segment(F.concat(F.lit(OPEN), F.url_encode(turn["role"]), F.lit("\n")), F.lit(False)),
            segment(F.array_join(F.transform(joined_texts(turn["parts"]), _visited), ""), turn["role"] == "assistant"),
            segment(F.lit(CLOSE + "\n"), F.lit(False)),
        )

    attached = F.flatten(F.transform("turns", lambda t: F.filter(t["parts"], lambda p: p["kind"].isin(*TOKENS))))
    out = turns.select(
        "key", F.flatten(F.transform("turns", written)).alias("segments"), F.transform(attached, _expanded).alias("attachments")
    )
    total = F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
    return out.withColumn("attachment_tokens", total).withColumnRenamed("key", key)


def read_back(conversations: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted text conversations say: counts and digests of their turns and of the text under the loss mask."""
    whole = F.array_join(F.col("segments.text"), "")
    # Nothing but a real turn's end holds the closing mark, so the text falls apart into its turns.
    turns = F.split("whole", r"<\|im_end\|>\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def turn(text: Column) -> Column:
        role = F.substring_index(text, "\n", 1)
        body = F.substr(text, F.length(role) + 2)
        return F.concat(F.url_decode(F.substr(role, F.lit(len(OPEN) + 1))), F.lit("\n"), unescape(body), F.lit("\n"))

    masked = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return (
        conversations.select(F.col(key), whole.alias("whole"), F.array_join(masked, "").alias("loss"))
        .withColumn("turns", turns)
        .select(
            key,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            F.sha2("loss", 256).alias("loss_sha256"),
            F.length("whole").cast("long").alias("formatted_chars"),
        )
    )


def format_texts(conversations: DataFrame) -> DataFrame:
    """Format conversations of plain texts and read the result back."""
    return read_back(formatted(conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))))
