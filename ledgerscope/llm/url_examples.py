"""A small labelled URL dataset for bootstrapping a model until real labels are available.

The URLs are synthetic: each is generated from the word lists below under a reserved example domain.
"""

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Keywords for site categories that are typically excluded from training corpora.
BLOCKED_TOPICS = {
    "gambling": "bet bets betting bingo bonus casino jackpot lottery poker roulette slots win",
    "adult": "adult camgirls erotic escort fetish hookup nude porn sexy xxx",
    "drugs": "cheap cialis diet meds pharma pills steroids viagra",
    "advertising": "ads adserver affiliate banner clicks popunder track tracker",
    "spam": "backlinks crack farm free keygen payday prize replica spam warez",
}
# Keywords for benign site categories.
ALLOWED_TOPICS = {
    "news": "daily gazette herald journal nation news observer north south times weather world",
    "learning": "academy college education history learning library maths research science theory",
    "technology": "code data developer docs engineering hardware manual network python software",
    "culture": "arts author books cinema heritage literature museum music theatre writing",
    "public": "city community council county energy foundation health station transport",
    "leisure": "cooking family football garden hiking kitchen outdoor recipes table travel",
}

_SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.", "en.")
_DOMAINS = ("example.com", "example.net", "example.org", "example")
_PATH_PREFIXES = ("", "/en", "/fr", "/de", "/es", "/articles", "/p", "/2021/05")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def generate_example_urls(
    spark: SparkSession, per_topic: int = 400, seed: int = 0
) -> DataFrame:
    """Generate rows of ``url`` and ``blocked``. The two classes differ only in vocabulary."""
    rng = random.Random(seed)
    allowed_words = " ".join(ALLOWED_TOPICS.values()).split()

    def generate_name() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))

    def generate_url(words: list[str]) -> str:
        affixes = [
            "",
            "",
            generate_name(),
            rng.choice(words),
            rng.choice(allowed_words),
        ]
        prefix, suffix = rng.sample(affixes, 2)
        site = rng.choice(("-", "")).join(
            filter(None, [prefix, rng.choice(words), suffix])
        )
        page = rng.choice(words) if rng.random() < 0.3 else rng.randrange(100_000)
        host = f"{rng.choice(_SUBDOMAINS)}{site}.{rng.choice(_DOMAINS)}"
        return f"https://{host}{rng.choice(_PATH_PREFIXES)}/{page}{rng.choice(_PATH_SUFFIXES)}"

    rows = [
        {"url": generate_url(words.split()), "blocked": topics is BLOCKED_TOPICS}
        for topics in (BLOCKED_TOPICS, ALLOWED_TOPICS)
        for words in topics.values()
        for _ in range(per_topic)
    ]
    # Add random names as negative examples, since most sites are benign with uninformative names.
    rows += [
        {"url": generate_url([generate_name(), generate_name()]), "blocked": False}
        for _ in range(len(rows) // 2)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
