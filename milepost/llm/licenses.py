"""Detect each file's license from its own notice, falling back to the nearest license file.

Candidate passages are matched against templates by the cosine similarity of their sparse TF-IDF
vectors. A license file applies to its directory and all subdirectories.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    split,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from milepost.llm.batches import configure_small_batches
from milepost.llm.corpus import materialize, text_or_empty
from milepost.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    PROPER_NAMES,
    TEMPLATES,
    UNKNOWN_LICENSE,
)
from milepost.llm.skew import join_back, with_salt, salt_bitmask

LICENSE_FILE_PATTERN = (
    r"(?i)^(licen[sc]e|copying|unlicense)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# Lowercase keyword stems. Every license notice is expected to contain at least one.
LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "public domain",
    "cc0",
)
# Maximum distance between keyword lines in one header, and the number of trailing lines included.
MAX_HEADER_GAP = 4
WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+(?:\.[1-9]\d*)?")
SENTENCE_END_PATTERN = re.compile(r"[.!?]\s+")
VERSION_PATTERN = re.compile(r"\d(\.\d+)?")
# Stripping these affixes normalizes "v2", "2" and "2.0" to the same token.
VERSION_AFFIX_PATTERN = re.compile(r"v(?=\d)|(?<=\d)\.0\b")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the ``license`` and its ``origin`` for each row (``doc_id``, ``path``, ``text``).

    ``origin`` is "own" if any passage in the text matches a template. Otherwise it is "inherited"
    if the file's directory or an ancestor has a license file, or "none" with null license columns.
    ``similarity`` and ``license_path`` describe the selected match.

    An unmatched license file is reported as NOASSERTION, which blocks inheritance from parent
    directories. A notice that resembles a template but has a different license name or version is
    also NOASSERTION. If a directory has several license files, the best match is used, with ties
    broken by path. A null or empty text has no notice, and a file with a null path inherits no
    license. All rows are returned, including those with a null or duplicate id or path.
    """
    configure_small_batches(files.sparkSession)
    matcher = TemplateMatcher(templates, min_similarity)

    @arrow_udf("license string, similarity double")
    def match(texts: pa.Array, include_full_text: pa.Array) -> pa.Array:
        result_type = pa.struct({"license": pa.string(), "similarity": pa.float64()})
        contents = (text.as_py() for text in texts)
        return pa.array(
            map(matcher.best_match, contents, include_full_text.to_pylist()),
            result_type,
        )

    path_parts = array_remove(split(col("path").cast("string"), "/"), "")
    is_license_file = try_element_at(path_parts, lit(-1)).rlike(LICENSE_FILE_PATTERN)
    scanned_df = materialize(
        files.select(
            "doc_id",
            col("path").cast("string"),
            F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                "directory"
            ),
            is_license_file.alias("is_license_file"),
            match(text_or_empty(), is_license_file).alias("match"),
        )
    )
    own_license = coalesce(
        "match.license", when(col("is_license_file"), UNKNOWN_LICENSE)
    )
    license_info = struct(
        own_license.alias("license"),
        "match.similarity",
        col("path").alias("license_path"),
    )
    scanned_df = with_salt(
        scanned_df.withColumn("own", when(own_license.isNotNull(), license_info)),
        "doc_id",
        "path",
    )
    origin = (
        when(col("own").isNotNull(), "own")
        .when(col("inherited").isNotNull(), "inherited")
        .otherwise("none")
    )
    return (
        join_back(
            scanned_df, _resolve_directory_licenses(scanned_df), ["directory"], "left"
        )
        .withColumn("finding", coalesce("own", "inherited"))
        .select("doc_id", "path", "finding.*", origin.alias("origin"))
    )


def _resolve_directory_licenses(scanned_df: DataFrame) -> DataFrame:
    """Resolve each directory's license from the nearest license file in it or an ancestor."""
    sort_key = struct(-zeroifnull("own.similarity"), "own.license_path", "own.license")
    declared_licenses = (
        scanned_df.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(min_by("own", sort_key).alias("declared"))
    )
    depths = sequence(lit(0), size("directory"))
    directory_ancestors = with_salt(
        scanned_df.filter(col("directory").isNotNull())
        .groupBy("directory")
        .agg(struct(salt_bitmask()).alias("summary"))
        .withColumn("depth", explode(depths))
        .withColumn("ancestor", F.slice("directory", 1, "depth")),
        "directory",
    )
    # The root is an ancestor of every directory, so this join is also skewed by hot keys.
    ancestor_licenses = (
        directory_ancestors.groupBy("ancestor")
        .agg(salt_bitmask())
        .join(declared_licenses, "ancestor")
    )
    return (
        join_back(directory_ancestors, ancestor_licenses, ["ancestor"])
        .groupBy("directory", "summary")
        .agg(max_by("declared", "depth").alias("inherited"))
        .select("directory", "summary.*", "inherited")
    )


class TemplateMatcher:
    """Match text to license templates using an inverted index of unigram and bigram TF-IDF vectors.

    Document frequencies are computed over the licenses, so results do not depend on the corpus.
    An out-of-vocabulary term cannot distinguish licenses, so it gets the minimum IDF, the same as a
    term that appears in all of them.
    """

    def __init__(self, templates: Sequence[tuple[str, str]], min_similarity: float):
        self._min_similarity = min_similarity
        self._licenses = [name for name, _ in templates]
        self._identities = [_Identity(_count_terms(text)) for _, text in templates]
        term_license_pairs = {
            (term, name) for name, text in templates for term in _count_terms(text)
        }
        n_licenses = len(set(self._licenses))
        doc_frequencies = Counter(term for term, _ in term_license_pairs)
        self._idf = {
            term: 1 + math.log(n_licenses / n) for term, n in doc_frequencies.items()
        }
        self._postings = defaultdict(list)
        for template_id, (_, text) in enumerate(templates):
            for term, weight in self._vector(text).items():
                self._postings[term].append((template_id, weight))

    def best_match(
        self, text: str, include_full_text: bool = False
    ) -> tuple[str | None, float | None]:
        """Return the best-matching license across all passages, and its cosine similarity.

        Known licenses take precedence over unknown ones, which take precedence over "all rights
        reserved". Ties are broken by name.
        """
        passages = {*_iter_candidate_passages(text), text if include_full_text else ""}
        matches = [
            (name == ALL_RIGHTS_RESERVED, name == UNKNOWN_LICENSE, -similarity, name)
            for passage in passages
            for name, similarity in self._matches(passage)
        ]
        if not matches:
            return None, None
        *_, negated_similarity, name = min(matches)
        return name, min(-negated_similarity, 1.0)

    def _matches(self, passage: str) -> Iterator[tuple[str, float]]:
        """Yield the license and cosine similarity of each template that meets the threshold."""
        vector = self._vector(passage)
        similarities = defaultdict(float)
        for term, weight in vector.items():
            for template_id, template_weight in self._postings.get(term, ()):
                similarities[template_id] += weight * template_weight
        identity = _Identity(vector)
        for template_id, similarity in similarities.items():
            if similarity >= self._min_similarity:
                identity_matches = identity.fits(self._identities[template_id])
                yield (
                    self._licenses[template_id] if identity_matches else UNKNOWN_LICENSE
                ), similarity

    def _vector(self, text: str) -> dict[str, float]:
        weights = {
            term: (1 + math.log(n)) * self._idf.get(term, 1.0)
            for term, n in _count_terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}


class _Identity:
    """The license names and version numbers found in a text's terms."""

    def __init__(self, terms: Collection[str]):
        self.names = PROPER_NAMES.intersection(terms)
        self.versions = set(filter(VERSION_PATTERN.fullmatch, terms))

    def fits(self, template: "_Identity") -> bool:
        """Return True if all of the template's names are present and versions do not conflict."""
        both_versioned = self.versions and template.versions
        version_conflict = both_versioned and self.versions.isdisjoint(
            template.versions
        )
        return template.names <= self.names and not version_conflict


def _count_terms(text: str) -> Counter[str]:
    words = WORD_PATTERN.findall(
        VERSION_AFFIX_PATTERN.sub("", text.lower().replace("licenc", "licens"))
    )
    return Counter([*words, *map(" ".join, pairwise(words))])


def _iter_candidate_passages(text: str) -> Iterator[str]:
    """Yield lines and sentences with a license keyword, the headers they form, and their paragraphs.

    A wrapped notice may start one line before its first keyword, so paragraphs are generated both
    with and without that line.
    """
    text = text.lower()
    keywords = [keyword for keyword in LICENSE_KEYWORDS if keyword in text]
    lines = text.split("\n") if keywords else []
    headers: list[list[int]] = []
    for line_number, line in enumerate(lines):
        if any(keyword in line for keyword in keywords):
            yield line
            yield from (
                part
                for part in SENTENCE_END_PATTERN.split(line)
                if any(k in part for k in keywords)
            )
            if not headers or line_number - headers[-1][-1] > MAX_HEADER_GAP:
                headers.append([])
            headers[-1].append(line_number)
    for line_numbers in headers:
        yield "\n".join(lines[line_numbers[0] : line_numbers[-1] + 1])
        for start in {line_numbers[0], max(line_numbers[0] - 1, 0)}:
            yield from _split_paragraphs(
                lines[start : line_numbers[-1] + 1 + MAX_HEADER_GAP]
            )


def _split_paragraphs(lines: Sequence[str]) -> Iterator[str]:
    groups = groupby(lines, lambda line: bool(WORD_PATTERN.search(line)))
    return ("\n".join(group) for has_words, group in groups if has_words)
