"""A small English starter lexicon. Production use requires a larger one that covers the feed's languages."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagtide import schemas

# Sentiment words by polarity.
_WORDS_BY_POLARITY = {
    1.0: "amazing awesome best brilliant excellent fantastic outstanding perfect superb wonderful",
    0.7: "beautiful delighted excited fascinating good great happy impressive love loved lovely proud",
    0.4: "better calm clever cool enjoy fine fun glad helpful hopeful interesting nice promising thanks useful",
    -0.4: "annoying boring confusing difficult dull late poor slow sorry tired unfair weak worried worse wrong",
    -0.7: "afraid angry bad broken dangerous disappointed failed hate hated painful sad stupid ugly useless",
    -1.0: "appalling atrocious awful disaster disgusting dreadful furious horrible terrible worst",
}
# Intensifiers by the factor that they apply to the next word.
_INTENSIFIERS = {
    1.6: "absolutely extremely incredibly utterly",
    1.3: "really so truly very",
    0.8: "fairly rather",
    0.5: "barely slightly somewhat",
}
_NEGATIONS = "aren't can't cannot didn't doesn't don't isn't never no not wasn't weren't without won't"


def starter_lexicon(spark: SparkSession) -> DataFrame:
    """Return the lexicon as `schemas.LEXICON_ENTRY` rows. A word's subjectivity increases with its absolute polarity."""
    entries = [
        (word, "word", polarity, (1 + abs(polarity)) / 2, 1.0, 3 * polarity)
        for polarity, words in _WORDS_BY_POLARITY.items()
        for word in words.split()
    ]
    entries += [
        (word, "intensifier", 0.0, 0.0, factor, 0.0)
        for factor, words in _INTENSIFIERS.items()
        for word in words.split()
    ]
    entries += [(word, "negation", 0.0, 0.0, 1.0, 0.0) for word in _NEGATIONS.split()]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), names=schemas.LEXICON_ENTRY.names)
    )
