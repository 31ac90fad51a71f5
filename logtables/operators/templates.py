"""Templates behind failure messages: which words are fixed and which vary.

Messages are linked when they differ only in digits, or when many of them differ only in one and the same word.  Linked
messages share a template, in which every word that differs among them varies.  Copies of a message are counted before
anything is compared, and messages meet by hashes of their other words, never pair by pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtables.operators.metrics import is_error
from logtables.session import shared_dir

VARYING = "<*>"
#: So many messages that differ only in one word show that this word varies.
ENOUGH = 20


def _without_each_word(words: str) -> Column:
    """For each word of a message, a 128-bit hash of all others with their places."""

    def hashes(seed: int) -> Column:
        own = F.transform(words, lambda word, k: F.xxhash64(F.lit(seed), k, word))
        whole = F.aggregate(own, F.xxhash64(F.lit(seed), F.size(words)), lambda a, b: a.bitwiseXOR(b))
        return F.transform(F.array(F.struct(own.alias("own"), whole.alias("whole"))), lambda h: F.transform(h["own"], lambda x: x.bitwiseXOR(h["whole"])))[0]

    return F.zip_with(hashes(1), hashes(2), lambda a, b: F.struct(a.alias("a"), b.alias("b")))


def _linked(messages: DataFrame) -> DataFrame:
    """``form`` and ``label`` of each form (message without its digits) linked with others; linked ones share a label."""
    others = F.posexplode(_without_each_word("words")).alias("place", "others")
    sharing = messages.select("form", others).groupBy("place", "others", "form").agg(F.count(F.lit(1)).alias("messages"))
    many = sharing.groupBy("place", "others").agg(F.sum("messages").alias("messages"), F.count(F.lit(1)).alias("forms"))
    many = many.where((F.col("messages") >= ENOUGH) & (F.col("forms") > 1)).select("place", "others")
    links = sharing.join(many, ["place", "others"]).select(F.struct("place", "others").alias("link"), "form").checkpoint(eager=True)
    labels = links.select("form", F.col("form").alias("label")).distinct()
    while True:  # each round, a form takes the smallest label that its links know
        known = links.join(labels, "form").groupBy("link").agg(F.min("label").alias("label"))
        nearest = links.join(known, "link").groupBy("form").agg(F.min("label").alias("nearest"))
        moved = labels.join(nearest, "form").select("form", F.col("nearest").alias("label"), (F.col("nearest") < F.col("label")).alias("moved"))
        moved = moved.checkpoint(eager=True)
        labels = moved.select("form", "label")
        if moved.where("moved").isEmpty():
            return labels


def failure_templates(logs: DataFrame) -> DataFrame:
    """One row per template of the failed requests' messages, with the requests and the distinct messages behind it.

    A message is the first line of ``msg``; null ones are left out.  ``<*>`` stands for a word that varies.  A word
    varies if the template's messages differ there, which takes digits alone or ``ENOUGH`` messages that are equal in all
    other words.  Linking runs when this is called and needs a checkpoint folder.
    """
    shared_dir(logs.sparkSession)
    message = F.substring_index("msg", "\n", 1).alias("message")
    counted = logs.where(is_error() & F.col("msg").isNotNull()).groupBy(message).agg(F.count(F.lit(1)).alias("requests"))
    form = F.sha2(F.regexp_replace("message", "[0-9]+", "0"), 256).alias("form")
    messages = counted.select("requests", F.split("message", " ").alias("words"), form).checkpoint(eager=True)
    labelled = messages.join(_linked(messages), "form", "left").withColumn("label", F.coalesce("label", "form"))

    words = labelled.select("label", F.posexplode("words").alias("place", "word")).groupBy("label", "place")
    word = F.when(F.min("word") == F.max("word"), F.min("word")).otherwise(VARYING)
    in_order = F.array_sort(F.collect_list(F.struct("place", "word")))["word"]
    templates = words.agg(word.alias("word")).groupBy("label").agg(F.array_join(in_order, " ").alias("template"))
    totals = labelled.groupBy("label").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("messages"))
    return templates.join(totals, "label").groupBy("template").agg(F.sum("requests").alias("requests"), F.sum("messages").alias("messages"))
