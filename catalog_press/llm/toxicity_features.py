"""Dense text features for toxicity classification. Each distinct word in a batch is processed once."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from catalog_press.llm.arrays import distinct_words, run_start_mask

# Common insults and second-person words in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch dumb dumbass fool fuck fucking idiot idiots imbecile jerk loser moron shit stupid
    arschloch dummkopf scheiße trottel vollidiot
    abruti connard crétin imbécile merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()

# A learned lexicon holds whole words and stems. A stem is a word prefix marked with a space, which no word contains.
STEM_LENGTHS = (4, 5, 6, 7)
_STEM_MARKER = " "

_LEXICON_FEATURES = (
    "density",
    "total",
    "strongest",
    "second",
    "third",
    "near_second_person",
)
FEATURES = (
    "log_words",
    "second_person_rate",
    "capitals_rate",
    "capitalized_rate",
    "punctuation_rate",
    "exclamation_rate",
    "question_rate",
    "obfuscation_rate",
    *(
        f"{lexicon}_{feature}"
        for lexicon in ("insult", "word", "stem")
        for feature in _LEXICON_FEATURES
    ),
)

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…–—"
_OBFUSCATION_PATTERN = r"\pL[013457@$!*#]+\pL|^(\pL[._-]){2,}\pL$"
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights from 0 to 1. Each row of ``weights`` is one version of the lexicon."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array, version: int) -> np.ndarray:
        return np.append(self.weights[version], 0)[
            pc.index_in(terms, value_set=self.terms).fill_null(-1).to_numpy()
        ]


class TokenizedTexts:
    """The distinct words in a batch of texts, raw (``written``) and normalised (``plain``), and their occurrences."""

    def __init__(self, texts: pa.Array):
        self.text_count = len(texts)
        self.written, self.occurrences, self.owners = distinct_words(
            texts.cast(pa.string())
        )
        self.bare = pc.utf8_trim(self.written, _PUNCTUATION)
        lowercased = pc.utf8_lower(self.bare)
        self.obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        deobfuscated = [
            word.translate(_DEOBFUSCATION_TABLE)
            for word in lowercased.filter(self.obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            lowercased, self.obfuscated, pa.array(deobfuscated, pa.string())
        )

    def stems(self) -> list[pa.Array]:
        """Return one array of stems per stem length, with null where the word is too short."""
        word_lengths = pc.utf8_length(self.plain)
        return [
            pc.if_else(
                pc.less(word_lengths, length),
                None,
                pc.utf8_replace_slice(self.plain, length, 2**31, _STEM_MARKER),
            )
            for length in STEM_LENGTHS
        ]

    def document_counts(self) -> tuple[pa.Array, np.ndarray]:
        """Return every word and stem with its document frequency."""
        word_ids, text_ids = _distinct_pairs(
            self.occurrences, self.owners, self.text_count
        )
        terms, counts = [], []
        for word_forms in (self.plain, *self.stems()):
            encoded = word_forms.fill_null("").dictionary_encode()
            term_ids, _ = _distinct_pairs(
                encoded.indices.to_numpy()[word_ids], text_ids, self.text_count
            )
            terms.append(encoded.dictionary)
            counts.append(np.bincount(term_ids, minlength=len(encoded.dictionary)))
        return pa.concat_arrays(terms), np.concatenate(counts)

    def totals(self, word_values: pa.Array) -> np.ndarray:
        """Sum ``word_values``, given per distinct word, over the words of each text."""
        return np.bincount(
            self.owners,
            np.asarray(word_values, float)[self.occurrences],
            self.text_count,
        )


def compute_features(texts: pa.Array, lexicon: Lexicon, version: int) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, all zeros for a text without words."""
    tokens = TokenizedTexts(texts)
    word_counts = np.maximum(np.bincount(tokens.owners, minlength=len(texts)), 1)
    is_second_person = pc.is_in(tokens.plain, pa.array(SECOND_PERSON))
    word_features = [
        is_second_person,
        pc.and_(
            pc.utf8_is_upper(tokens.bare), pc.greater(pc.utf8_length(tokens.bare), 1)
        ),
        pc.utf8_is_title(tokens.bare),
        pc.subtract(pc.utf8_length(tokens.written), pc.utf8_length(tokens.bare)),
        pc.count_substring(tokens.written, "!"),
        pc.count_substring(tokens.written, "?"),
        tokens.obfuscated,
    ]
    columns = [
        np.log(word_counts),
        *(tokens.totals(feature) / word_counts for feature in word_features),
    ]

    pronoun_positions = np.flatnonzero(np.asarray(is_second_person)[tokens.occurrences])
    for weights in (
        np.asarray(pc.is_in(tokens.plain, pa.array(INSULTS)), float),
        lexicon.weigh(tokens.plain, version),
        np.maximum.reduce([lexicon.weigh(stems, version) for stems in tokens.stems()]),
    ):
        columns += _compute_lexicon_features(
            tokens, weights, word_counts, pronoun_positions
        )
    return np.column_stack(columns)


def _compute_lexicon_features(
    tokens: TokenizedTexts,
    weights: np.ndarray,
    word_counts: np.ndarray,
    pronoun_positions: np.ndarray,
) -> list:
    hits = np.flatnonzero((weights > 0)[tokens.occurrences])
    hit_text_ids = tokens.owners[hits]
    hit_weights = weights[tokens.occurrences[hits]]
    total = np.bincount(hit_text_ids, hit_weights**2, tokens.text_count)

    word_ids, text_ids = _distinct_pairs(
        tokens.occurrences[hits], hit_text_ids, tokens.text_count
    )
    order = np.lexsort((-weights[word_ids], text_ids))
    word_ids = word_ids[order]
    text_ids = text_ids[order]
    ranks = np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
    top_weights = np.zeros((3, tokens.text_count))
    top_weights[ranks[ranks < 3], text_ids[ranks < 3]] = weights[word_ids[ranks < 3]]

    max_proximity = np.zeros(tokens.text_count)
    next_pronoun = np.searchsorted(pronoun_positions, hits)
    for neighbour in (next_pronoun - 1, next_pronoun) if len(pronoun_positions) else ():
        positions = pronoun_positions[np.clip(neighbour, 0, len(pronoun_positions) - 1)]
        proximity = (tokens.owners[positions] == hit_text_ids) / np.maximum(
            np.abs(positions - hits), 1
        )
        np.maximum.at(max_proximity, hit_text_ids, hit_weights * proximity)
    return [total / word_counts, total, *top_weights, max_proximity]


def _distinct_pairs(
    term_ids: np.ndarray, text_ids: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(term_ids.astype(np.int64) * text_count + text_ids)
    return np.divmod(pairs[run_start_mask(pairs)], text_count)
