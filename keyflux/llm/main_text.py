"""Extract the main text of web pages: what a site repeats from page to page is not the article.

Each page is a sequence of words.  Words covered by a passage that other pages of
the host have too are the site's own furniture: menus, notices, adverts, footers.
Markup helps where it is clear.  Text inside an article element stays whole, since
quotations, licences and copied articles repeat too, and parts named as something
else go even where they are unique, like readers' comments or the menu of a site
with few pages.

Passages are counted over all pages of a host, however many there are, so a page's
text depends neither on how rows are dealt over tasks nor on how much a task reads.
A passage has to stand on one page in COMMON_PAGES, as on a large site some pages
have a phrase in common by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.llm.html_blocks import ARTICLE, UNKNOWN, Block, blocks_of
from keyflux.sources.tables import read_table

PASSAGE_WORDS = 6  # tags at which blocks begin count as words
COMMON_PAGES = 200
PART_BYTES = 1 << 20  # characters of HTML that a task holds as words at once


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, "^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def _passages(words: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passages of ``least`` words within one page, and a 64-bit hash of each; pages stand one after the other."""
    h = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    count = max(0, len(words) - least + 1)
    names = np.zeros(count, np.uint64)
    for k in range(least):
        names = (names ^ (names >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + h[k : k + count]
    starts = np.flatnonzero(np.arange(count) + least <= np.repeat(np.cumsum(sizes), sizes)[:count])
    return starts, names[starts].view(np.int64)


def _covered(starts: np.ndarray, total: int, least: int) -> np.ndarray:
    """Which of ``total`` words lie in a passage that begins at one of ``starts``."""
    change = np.bincount(starts, minlength=total + 1) - np.bincount(starts + least, minlength=total + 1)
    return np.cumsum(change[:total]) > 0


def repeated_words(pages: list[np.ndarray], least: int = PASSAGE_WORDS) -> list[np.ndarray]:
    """For each page's word numbers: which words lie in a passage of ``least`` words that the host repeats.

    Such a passage stands on two different pages, and on one page in COMMON_PAGES.
    Pages equal throughout are not different, so that a page stored twice does not vanish.
    """
    sizes = np.array([len(p) for p in pages], np.int64)
    starts, names = _passages(np.concatenate([*pages, np.zeros(0, np.int64)]), sizes, least)
    seen = pd.DataFrame({"name": names, "page": np.repeat(np.arange(len(pages)), sizes)[starts]})
    contents = {p.tobytes(): n for n, p in enumerate(pages)}
    seen["content"] = np.array([contents[p.tobytes()] for p in pages], np.int64)[seen["page"]]
    by_name = seen.groupby("name")
    repeated = (by_name["content"].transform("nunique") > 1) & (by_name["page"].transform("nunique") * COMMON_PAGES >= len(pages))
    return np.split(_covered(starts[repeated], int(sizes.sum()), least), np.cumsum(sizes)[:-1])


def _kept(block: Block, repeated: np.ndarray) -> Iterable[str]:
    """The words of a block that belong to the main text."""
    if block.part == ARTICLE:
        return block.words
    if block.part != UNKNOWN or 2 * repeated.sum() > len(repeated):
        return ()
    return (word for word, known in zip(block.words, repeated) if not known)


def _streams(pages: Iterable[str]) -> tuple[list[list[Block]], np.ndarray, np.ndarray]:
    """The blocks of each page, hashes of all pages' words and tags outside articles, and how many each page has."""
    blocks = [blocks_of(p) for p in pages]
    streams = [[w for b in own for w in (f"<{b.element}>", *(b.words if b.part != ARTICLE else ()))] for own in blocks]
    words = np.array([w for s in streams for w in s], object)
    hashes = pd.util.hash_array(words) if len(words) else np.zeros(0, np.uint64)
    return blocks, hashes, np.array([len(s) for s in streams], np.int64)


def _text(blocks: list[Block], repeated: np.ndarray) -> str:
    """A page's main text: its blocks in page order, joined by one space."""
    kept, at = [], 0
    for block in blocks:
        size = 0 if block.part == ARTICLE else len(block.words)
        kept.extend(_kept(block, repeated[at + 1 : at + 1 + size]))
        at += 1 + size
    return " ".join(kept)


def main_texts(pages: list[str]) -> list[str]:
    """The main text of each page of one host that fits into memory."""
    blocks, words, sizes = _streams(pages)
    return [_text(own, repeated) for own, repeated in zip(blocks, repeated_words(np.split(words, np.cumsum(sizes)[:-1])))]


def _parts(batch: pd.DataFrame, part_bytes: int) -> Iterator[pd.DataFrame]:
    """The batch's rows in groups of about ``part_bytes`` characters of HTML."""
    part = batch["html"].str.len().cumsum() // part_bytes
    return (rows for _, rows in batch.groupby(part, sort=False))


def _site_passages(rows: DataFrame, part_bytes: int) -> DataFrame:
    """One row per page and passage: ``site``, ``page``, ``passage``, ``content`` (of the whole page) and ``open``.

    ``open`` marks passages with words that markup does not decide on.
    """

    def gather(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for batch in batches for p in _parts(batch, part_bytes)):
            blocks, words, sizes = _streams(part["html"])
            starts, names = _passages(words, sizes, PASSAGE_WORDS)
            number = np.repeat(np.arange(len(part)), sizes)[starts]
            contents = [xxhash.xxh64_intdigest(w.tobytes()) for w in np.split(words, np.cumsum(sizes)[:-1])]
            undecided = [b.part == UNKNOWN for own in blocks for b in own for _ in range(1 + (b.part != ARTICLE) * len(b.words))]
            before = np.append(0, np.cumsum(undecided, dtype=np.int64))
            found = pd.DataFrame({"number": number, "passage": names, "open": before[starts + PASSAGE_WORDS] > before[starts]})
            found = found.groupby(["number", "passage"], as_index=False, sort=False)["open"].max()
            for name, values in (("site", part["site"]), ("page", part["page"]), ("content", np.array(contents, np.uint64).view(np.int64))):
                found[name] = np.asarray(values)[found["number"]]
            yield found[["site", "page", "passage", "content", "open"]]

    return rows.select("site", "page", "html").mapInPandas(gather, "site long, page long, passage long, content long, open boolean")


def extract_main_text(pages: DataFrame, id_col: str = "page_id", part_bytes: int = PART_BYTES) -> DataFrame:
    """One row per input row: its id, ``url`` and ``text``, the main text (empty if there is none).

    A null page counts as empty; pages with a null url or one without a host are
    taken as one site.  Repeated rows have equal results.  ``part_bytes`` bounds a
    task's memory and changes no result.  An empty table gives an empty result;
    other columns may have any name.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("string").alias("id"),  # pandas would turn whole numbers beside a null into fractions
        "url",
        html.alias("html"),
        F.xxhash64(host_of(F.col("url"))).alias("site"),
        F.xxhash64(html).alias("page"),
    )
    seen = _site_passages(rows, part_bytes)
    counted = seen.groupBy("site", "passage").agg(F.min("content").alias("a"), F.max("content").alias("b"), F.count("*").alias("on_pages"))
    totals = rows.groupBy(F.col("site").alias("of_site")).agg(F.count("*").alias("pages"))
    # Sides are joined on complements, so that each has its own exchange and Spark can split a passage or page that is very frequent.
    repeated = (
        counted.filter("a < b")
        .join(totals, F.col("site") == F.col("of_site"))
        .filter(F.col("on_pages") * COMMON_PAGES >= F.col("pages"))
        .select(F.bitwise_not("site").alias("not_site"), F.bitwise_not("passage").alias("not_passage"))
    )
    known = (
        seen.filter("open")
        .join(repeated, (F.bitwise_not("site") == F.col("not_site")) & (F.bitwise_not("passage") == F.col("not_passage")))
        .groupBy("site", "page")
        .agg(F.collect_set("passage").alias("passages"))
        .select(F.bitwise_not("site").alias("not_site"), F.bitwise_not("page").alias("not_page"), "passages")
    )

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in (p for batch in batches for p in _parts(batch, part_bytes)):
            texts = []
            for html, passages in zip(part["html"], part["passages"]):
                (blocks,), words, sizes = _streams([html])
                starts, names = _passages(words, sizes, PASSAGE_WORDS)
                repeated = np.isin(names, [] if passages is None else passages)
                texts.append(_text(blocks, _covered(starts[repeated], len(words), PASSAGE_WORDS)))
            yield pd.DataFrame({"id": part["id"], "url": part["url"], "text": texts})

    with_known = rows.join(known, (F.bitwise_not("site") == F.col("not_site")) & (F.bitwise_not("page") == F.col("not_page")), "left")
    found = with_known.select("id", "url", "html", "passages").mapInPandas(extract, "id string, url string, text string")
    return found.select(F.col("id").cast(dict(pages.dtypes)[id_col]).alias(id_col), "url", "text")


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page's main text and its length in characters."""
    found = extract_main_text(read_table(spark, base_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
