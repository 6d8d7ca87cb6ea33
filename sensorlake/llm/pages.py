"""The main text of web pages, without what a site repeats on its pages."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, stored

# Words that a text repeated across pages has at least.
LONG = 8
TOKEN_BYTES = 8

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "tfoot thead tr ul".split()
)
# Elements that close an open one of the same kind, and where the search for it ends.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr",), "th": ("tr",)}
HIDDEN = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea".split())
APART = frozenset("aside dialog footer form menu nav search".split())
# Words in a class, id or role that name a part of a page other than its article.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer menu menus nav navbar navigation newsletter notice notices pagination popup "
    "promo promoted promotion related replies reply share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)
HEADER_NAMES = frozenset(["header", "masthead"])
NAME = re.compile("[a-z]+")

OPEN, ARTICLE, DROPPED = 0, 1, 2


class _Blocks(HTMLParser):
    """Collects the blocks of text of a page, each with the kind of part it stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int]] = []
        self.stack: list[tuple[str, int | None]] = []
        self.kind: int | None = OPEN
        self.text: dict[int, list[str]] = {}

    def _kind(self, tag: str, attrs: list[tuple[str, str | None]]) -> int | None:
        if self.kind is None or tag in HIDDEN:
            return None
        if self.kind == DROPPED or tag in APART:
            return DROPPED
        if tag not in ("html", "body", "main"):
            named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            names = set(NAME.findall(named)) if named else ()
            if names and not APART_NAMES.isdisjoint(names):
                return DROPPED
            # An article's own header holds its title.
            if self.kind != ARTICLE and (tag == "header" or names and not HEADER_NAMES.isdisjoint(names)):
                return DROPPED
        return ARTICLE if tag in ("article", "main") else self.kind

    def end_block(self) -> None:
        for kind, parts in self.text.items():
            if text := " ".join("".join(parts).split()):
                self.blocks.append((text, kind))
        self.text = {}

    def _close(self, depth: int) -> None:
        if any(tag in BLOCKS for tag, _ in self.stack[depth:]):
            self.end_block()
        self.kind = self.stack[depth][1]
        del self.stack[depth:]

    def _close_open(self, tags: tuple[str, ...], stop: tuple[str, ...]) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] in tags:
                return self._close(depth)
            if self.stack[depth][0] in stop:
                return None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self._close_open(("p",), tuple(BLOCKS - {"p"}))
            self.end_block()
        if tag in SIBLINGS:
            self._close_open((tag,), SIBLINGS[tag])
        if tag in VOID or tag in ("td", "th"):
            self.handle_data(" ")
        if tag not in VOID:
            self.stack.append((tag, self.kind))
            self.kind = self._kind(tag, attrs)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # Outside of drawings and formulas a slash does not close an element.
        self.handle_starttag(tag, attrs)
        if self.kind is None and tag not in VOID and tag not in HIDDEN:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                return self._close(depth)

    def handle_data(self, data: str) -> None:
        if self.kind is not None:
            self.text.setdefault(self.kind, []).append(data)


def blocks(html: str) -> list[tuple[str, int]]:
    """The blocks of text in page order, each ``ARTICLE``, ``DROPPED`` (a part that is not the article) or ``OPEN``.

    Scripts, styles and other text that is not shown make no blocks.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def _parsed(pages: pa.Array) -> pa.Array:
    rows = [[{"text": t, "kind": k} for t, k in blocks(page.as_py() or "")] for page in pages]
    return pa.array(rows, pa.list_(pa.struct([("text", pa.string()), ("kind", pa.int32())])))


def suffixes(texts: list[str], least: int = LONG) -> Iterator[tuple[int, bytes, bytes]]:
    """Where each suffix of a page's blocks begins, the hashes of its first blocks, and how many words these have.

    A suffix has as many blocks as it takes to hold ``least`` words, and the
    short ones after them: a longer text that pages share is covered by the
    suffixes that begin within it.  Suffixes with fewer words are left out.
    """
    sizes = [text.count(" ") + 1 for text in texts]
    tokens = [xxhash.xxh3_64_digest(text.encode("utf-8", "replace")) for text in texts]
    for start in range(len(texts)):
        end, words = start, 0
        while end < len(texts) and words < least:
            words += sizes[end]
            end += 1
        if words < least:
            return
        after = 0
        while end < len(texts) and after + sizes[end] < least:
            after += sizes[end]
            end += 1
        yield start, b"".join(tokens[start:end]), bytes(min(size, least) for size in sizes[start:end])


SUFFIX = "host string, suffix binary, page long, id long, start int, sizes binary, open boolean"
COVERED = "id long, first int, last int"


def _suffix_array(parsed: DataFrame) -> DataFrame:
    """All suffixes of all pages in order, host by host.

    ``page`` identifies what a page says, so copies of a page count as one.
    Equal suffixes follow by page, so one that stands on very many pages is
    spread over many tasks as well.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple] = []
            for key, host, page in zip(*(batch.column(i).to_pylist() for i in range(3))):
                texts = [block["text"] for block in page]
                name = xxhash.xxh3_64_intdigest("\n".join(texts).encode("utf-8", "replace")) - 2**63
                undecided = _undecided(page)
                found += [(host, suffix, name, key, start, sizes, undecided) for start, suffix, sizes in suffixes(texts)]
            types = [pa.string(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.bool_()]
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [c.split()[0] for c in SUFFIX.split(", ")])

    host = F.lower(F.regexp_extract("url", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    known = parsed.select("id", host.alias("host"), "blocks").where("host != ''")
    return known.mapInArrow(rows, SUFFIX).orderBy("host", "suffix", "page", "id", "start")


def _undecided(page: list[dict]) -> bool:
    kinds = {block["kind"] for block in page}
    return OPEN in kinds and ARTICLE not in kinds


def _other_page(host: np.ndarray, page: np.ndarray) -> np.ndarray:
    """For each row the nearest earlier one of another page, or -1."""
    new = np.concatenate([[True], (page[1:] != page[:-1]) | (host[1:] != host[:-1])])
    return np.maximum.accumulate(np.where(new, np.arange(len(page)), 0)) - 1


def _shared(suffix: list[bytes], sizes: list[bytes], host: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many blocks each suffix has in common with another row, if these are long enough."""
    blocks = np.zeros(len(suffix), np.int64)
    for i, j in enumerate(other.tolist()):
        if 0 <= j < len(suffix) and host[i] == host[j]:
            a, b, same = suffix[i], suffix[j], 0
            if a == b:
                same = len(a)
            else:
                while a[same : same + TOKEN_BYTES] == b[same : same + TOKEN_BYTES] != b"":
                    same += TOKEN_BYTES
            if same and sum(sizes[i][: same // TOKEN_BYTES]) >= LONG:
                blocks[i] = same // TOKEN_BYTES
    return blocks


def _covered(array: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Blocks that neighbours in a sorted part of the array share, and the rows at its borders.

    These are the rows that have no row of another page before or after them, and the next such row.
    """
    host, page = array["host"].to_numpy(), array["page"].to_numpy()
    before = _other_page(host, page)
    after = len(page) - 1 - _other_page(host[::-1], page[::-1])[::-1]
    suffix, sizes = array["suffix"].to_pylist(), array["sizes"].to_pylist()
    shared = np.maximum(_shared(suffix, sizes, host, before), _shared(suffix, sizes, host, after))
    found = (shared > 0) & array["open"].to_numpy()
    start = array["start"].to_numpy()[found]
    columns = [array["id"].to_numpy()[found], start, (start + shared[found] - 1).astype(np.int32)]
    alone = np.flatnonzero((before < 0) | (after >= len(page)))
    border = np.unique(np.concatenate([alone, after[:1], before[-1:]]))
    return pa.table(columns, ["id", "first", "last"]), border[(border >= 0) & (border < len(page))]


def repeated_blocks(parsed: DataFrame) -> DataFrame:
    """Blocks ``first`` to ``last`` of the page ``id`` that another page of its host has in the same order.

    Only pages that do not mark their article are listed.  Neighbours in the
    suffix array share most.  Each task compares those in its part of the
    array; the rows at the borders, a page's at most, meet on the driver.
    """

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            array = pa.Table.from_batches(held)
            found, border = _covered(array)
            rows = array.take(border).append_column("part", pa.array([TaskContext.get().partitionId()] * len(border), pa.int32()))
            yield from pa.concat_tables([found, rows], promote_options="default").select(names).combine_chunks().to_batches()

    schema = f"{SUFFIX}, part int, first int, last int"
    names = [c.split()[0] for c in schema.split(", ")]
    found = stored(_suffix_array(parsed).mapInArrow(neighbours, schema), "repeated_blocks")
    borders = found.where("part is not null").drop("first", "last").toArrow()
    if not borders.num_rows:
        return found.select("id", "first", "last")
    order = [(c, "ascending") for c in ("part", "host", "suffix", "page", "id", "start")]
    across, _ = _covered(borders.take(pc.sort_indices(borders, order)))
    return found.where("part is null").select("id", "first", "last").union(parsed.sparkSession.createDataFrame(across, COVERED))


def main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the article of each page, and add its length ``n_chars``.

    Blocks of text are joined by line feeds, with single spaces for the white
    space inside them.  Parts whose element, class, id or role names them a
    menu, header, footer, sidebar, notice, advert, form or comments are left
    out.  If a page marks its article, the rest of that is the text, whether or
    not other pages quote it.  If not, texts of eight words or more that also
    stand on another page of the host go, and what is unique to the page stays.

    Null and empty pages have an empty text.  Pages without a host are not
    compared with others; pages that say the same count as one.  Other columns
    are kept, those called ``text`` and ``n_chars`` replaced.
    """
    keep = [c for c in pages.columns if c.lower() not in ("html", "text", "n_chars")]
    columns = F.struct(*[F.col(f"`{c}`") for c in keep]) if keep else F.lit(None).cast("struct<none:int>")
    parsed = stored(
        pages.select(
            columns.alias("columns"), F.col("url").cast("string").alias("url"),
            F.arrow_udf(_parsed, "array<struct<text:string,kind:int>>")(F.col("html").cast("string")).alias("blocks"),
        ).withColumn("id", F.monotonically_increasing_id()),
        "parsed_pages", "zstd",
    )
    repeated = repeated_blocks(parsed).groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("repeated"))
    marked = F.exists("blocks", lambda b: b.kind == ARTICLE)
    # Only pages that do not mark their article need to meet what is repeated.
    unmarked = parsed.where(~marked).join(repeated, "id", "left").withColumn("repeated", F.coalesce("repeated", F.array()))
    unique = F.filter(
        "blocks", lambda b, i: (b.kind == OPEN) & ~F.exists("repeated", lambda r: i.between(r["first"], r["last"]))
    )

    def texts(rows: DataFrame, kept: Column) -> DataFrame:
        return rows.select("columns", F.array_join(F.transform(kept, lambda b: b.text), "\n").alias("text"))

    found = texts(parsed.where(marked), F.filter("blocks", lambda b: b.kind == ARTICLE)).union(texts(unmarked, unique))
    return found.select(*[F.col(f"columns.`{c}`") for c in keep], "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return main_text(read_table(spark, base, "pages").select("page_id", "url", "html"))
