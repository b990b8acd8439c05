"""Synthetic random keys and identifiers for training the secret scanner when no labeled data is available."""

from __future__ import annotations

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierhouse.llm.corpus import build_array_literal, text

# Alphabets commonly used to encode keys.
_SECRET_ALPHABETS = [
    digits + "abcdef",
    digits + "ABCDEF",
    digits + ascii_lowercase,
    digits + ascii_uppercase,
    digits + ascii_letters,
    digits + ascii_letters + "+/",
    digits + ascii_letters + "-_",
    ascii_lowercase,
    ascii_uppercase,
    ascii_letters,
    ascii_lowercase + "234567",
    ascii_uppercase + "234567",
]

# Common words in variable names, config keys and paths.
_IDENTIFIER_WORDS = """
    abstract access account add address application array async attribute authentication backup base buffer build
    cache callback change check child class client code column command component config connection context controller
    count create current customer data database date default delete description display document element enable engine
    environment error event example exception export factory field file filter find first format from function get
    group handler header here http id image import index input instance interface item job json key layout length
    library list load local log manager max message method model module name network new next node number object
    option order output page parameter parse password path placeholder point product project property provider public
    query queue read record request resource response result return schema search secret server service session set
    settings size source start state status store stream string system table task template test text thread time token
    type update url user util validate value version view window with worker write your
""".split()


def generate_training_samples(
    docs: DataFrame, rows: int = 20_000, max_corpus_words: int = 20_000
) -> DataFrame:
    """Deterministically generate `rows` random keys and `rows` identifiers, with columns `text` and `is_random`.

    Identifiers join three words using common naming conventions, some with a numeric suffix. Half of the words are
    common in code. The rest are the `max_corpus_words` most frequent long words across all documents, so the models
    learn the spelling patterns of the corpus's languages.
    """
    long_words = F.regexp_extract_all(text(), F.lit(r" ([a-z]{12,40})(?=[ ,.])"), 1)
    word_counts_df = (
        docs.select(F.explode(long_words).alias("word")).groupBy("word").count()
    )
    top_words = [
        word
        for word, _ in word_counts_df.orderBy(F.desc("count"), F.xxhash64("word"))
        .limit(max_corpus_words)
        .collect()
    ]

    def sample_element(choices: Column, salt: int) -> Column:
        return F.get(
            choices, F.pmod(F.xxhash64("id", F.lit(salt)), F.size(choices)).cast("int")
        )

    ids_df = docs.sparkSession.range(rows)
    alphabet = sample_element(F.lit(_SECRET_ALPHABETS), 0)
    characters = F.transform(
        F.sequence(F.lit(1), F.lit(32)),
        lambda pos: F.substr(
            alphabet,
            F.pmod(F.xxhash64("id", pos), F.length(alphabet)).cast("int") + 1,
            F.lit(1),
        ),
    )
    keys_df = ids_df.select(
        F.concat_ws("", characters).alias("text"), F.lit(True).alias("is_random")
    )

    vocabulary = build_array_literal(
        top_words + _IDENTIFIER_WORDS * (len(top_words) // len(_IDENTIFIER_WORDS) + 1),
        "string",
    )
    parts = F.transform(
        F.sequence(F.lit(1), F.lit(3)), lambda salt: sample_element(vocabulary, salt)
    )
    suffix = F.expr("if(id % 5 = 0, string(id % 2030), NULL)")
    phrases_df = ids_df.select("id", F.concat_ws(" ", parts, suffix).alias("name"))
    naming_styles = F.expr(
        """array(replace(name, ' ', '_'), replace(name, ' ', '-'), replace(name, ' ', '/'), replace(name, ' ', ''),
                 upper(replace(name, ' ', '_')), upper(replace(name, ' ', '')), replace(initcap(name), ' ', ''),
                 replace(initcap(name), ' ', '-'))"""
    )
    return keys_df.union(
        phrases_df.select(sample_element(naming_styles, 0), F.lit(False))
    )
