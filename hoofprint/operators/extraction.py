"""Rule-driven extraction from a table of HTML pages.

Spark's xpath functions reject real-world HTML, and regular expressions cannot handle nesting, so a single
Arrow pass finds the elements and returns their raw text. All further parsing happens downstream in Spark.
"""

import re
import sys
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from hoofprint.functions.sql import literal, array_or_empty
from hoofprint.functions.text import WHITE_SPACE
from hoofprint.session import apply_default_config

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEXT = "text"
LEAD = "lead"
TEXT_NODES = "text_nodes"

# Extracted Python objects use more memory than the source pages, so results are flushed after this many input bytes.
SLICE_BYTES = 1 << 20
# Spark's default batches hold thousands of pages, and a worker keeps two batches in memory at a time.
PAGE_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES)}

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = ("script", "style")
# Start tags that implicitly close an open element whose end tag is optional in HTML.
IMPLIED_END_TAGS = {
    "p": {"p"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Matches the rest of a tag after its name. A quote opens a value only after '=', and end of input terminates any
# markup, which keeps matching linear on malformed pages. A script or style is a single token up to its end tag.
_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+')?+[^>=]*+)*+(?:>|\Z)"""
_RAW_TEXT = "|".join(
    rf"(?i:{tag})(?=[\s/>]){_TAG_REST}(?:[^<]++|<(?!/(?i:{tag})[\s/>]))*+"
    for tag in RAW_TEXT_TAGS
)
_MARKUP = re.compile(
    rf"(<(?:/[a-z]++>|{_RAW_TEXT}|/?[A-Za-z]{_TAG_REST}|!--.*?(?:-->|\Z)|[!?][^>]*+>?))",
    re.DOTALL,
)
_TAG = re.compile(rf"<(/?)([A-Za-z][^\s/>]*+)({_TAG_REST})(?<=>)")
_ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_SELF_CLOSING = re.compile(r"""(?:^|[\s"'])/>\Z""")
# Named entities in attributes require a trailing ';', so that '?a=1&copy=2' is left unchanged.
_CLOSED_ENTITY = re.compile(r"&(?:#\w+;?|\w+;)")
# Tag cache size limit, and the overhead per entry on top of two copies of its text.
_TAG_CACHE_BYTES = 16 << 20
_TAG_BYTES = 700
# Index of the document root. It starts before the first tag and uses the last entry in `ends`.
_DOCUMENT = -1


@dataclass(frozen=True, eq=False)
class Rule:
    """An element selector and the value to extract from its matches.

    An element matches if it has the given `tag` ("*" for any) and, if specified, an `attribute` whose
    value satisfies `equals` and `contains`. `take` is one of:

    - TEXT, all inner text; LEAD, the text before the first child element; TEXT_NODES, the direct child text nodes
    - "@name", the value of an attribute
    - a function from the inner text to a list of strings, which avoids a second round trip to Python
    - a nested Rule, applied within the element
    - a mapping from field names to any of these, which produces a struct

    A rule returns the first match (null if there is none), or a list of all matches if `every` is set. `child`
    matches direct children only. `with_siblings` extends a match over its following siblings, up to the next match.
    With `wanted=False` a rule matches nothing, so a job can skip its cost without changing the output schema.
    """

    tag: str
    attribute: str | None = None
    equals: str | None = None
    contains: str = ""
    take: "Take" = TEXT
    every: bool = False
    child: bool = False
    with_siblings: bool = False
    wanted: bool = True

    def accepts(self, attributes: Mapping[str, str]) -> bool:
        if self.attribute is None:
            return True
        value = attributes.get(self.attribute.lower())
        return (
            value is not None
            and self.contains in value
            and self.equals in (None, value)
        )


ExtractionSpec = str | Rule | Callable[[str], list[str]] | Mapping[str, "Take"]


def _iter_rules(take: ExtractionSpec) -> Iterator[Rule]:
    if isinstance(take, Rule) and take.wanted:
        yield take
        yield from _iter_rules(take.take)
    elif isinstance(take, Mapping):
        for field in take.values():
            yield from _iter_rules(field)


def _arrow_type(take: ExtractionSpec) -> pa.DataType:
    if isinstance(take, Rule):
        return (
            pa.list_(_arrow_type(take.take)) if take.every else _arrow_type(take.take)
        )
    if isinstance(take, str):
        if take not in (TEXT, LEAD, TEXT_NODES) and not take.startswith("@"):
            raise ValueError(f"A rule cannot take {take!r}.")
        return pa.list_(pa.string()) if take == TEXT_NODES else pa.string()
    if callable(take):
        return pa.list_(pa.string())
    return pa.struct({name: _arrow_type(field) for name, field in take.items()})


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value of any duplicate name."""
    attributes = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in reversed(_ATTRIBUTE.findall(text))
    }
    if "&" not in text:
        return attributes
    return {
        name: _CLOSED_ENTITY.sub(lambda entity: unescape(entity[0]), value)
        for name, value in attributes.items()
    }


@dataclass(slots=True)
class _Tag:
    """A markup token. Comments, declarations and truncated tags have an empty name."""

    name: str = ""
    is_end: bool = False
    is_empty: bool = False
    attributes: Mapping[str, str] | None = None
    rules: Sequence[Rule] = ()
    raw_text: str = ""


class _TagCache(dict[str, _Tag]):
    """Parsed tags keyed by raw markup. Most tags repeat across a site's pages, so caching avoids reparsing them."""

    def __init__(self, take: ExtractionSpec):
        self.size = 0
        self.rules = defaultdict(set)
        for rule in _iter_rules(take):
            self.rules[rule.tag.lower()].add(rule)

    def __missing__(self, markup: str) -> _Tag:
        match = _TAG.match(markup)
        if match is None:
            return _Tag()
        name, rest = match[2].lower(), match[3]
        attributes = _parse_attributes(rest)
        is_empty = name in VOID_TAGS or (
            rest.endswith("/>") and bool(_SELF_CLOSING.search(rest))
        )
        rules = [
            rule
            for key in (name, "*")
            for rule in self.rules.get(key, ())
            if rule.accepts(attributes)
        ]
        tag = _Tag(
            name, bool(match[1]), is_empty, attributes, rules, markup[match.end() :]
        )
        if name not in RAW_TEXT_TAGS:
            self._remember(markup, tag)
        return tag

    def _remember(self, markup: str, tag: _Tag) -> None:
        """Cache a tag, first evicting all entries if the cache is full. Frequent tags are quickly cached again."""
        if self.size > _TAG_CACHE_BYTES:
            self.clear()
            self.size = 0
        self[markup] = tag
        self.size += 2 * len(markup) + _TAG_BYTES


class _Page:
    """A page tokenised into tags and the text following each. Elements are identified by their start tag's index.

    `ends` holds the index at which each element ends, `parents` the element enclosing each index,
    and `found` the elements matched by each rule.
    """

    def __init__(self, html: str, tag_cache: _TagCache):
        tokens = _MARKUP.split(html)
        self.tags = [tag_cache[markup] for markup in tokens[1::2]]
        self.texts = tokens[2::2]
        self.ends = [len(self.tags)] * (len(self.tags) + 1)
        self.parents = [_DOCUMENT] * len(self.tags)
        self.found = defaultdict(list)
        self._nest()

    def _nest(self) -> None:
        texts = self.texts
        ends = self.ends
        parents = self.parents
        matches_by_rule = self.found
        open_elements = [_DOCUMENT]
        open_names = [""]
        last_tag_index = None
        open_counts = defaultdict(int)
        for index, tag in enumerate(self.tags):
            name = tag.name
            if tag.is_end:
                still_open = open_counts[name]
                while still_open:
                    open_counts[open_names[-1]] -= 1
                    ends[open_elements.pop()] = index
                    still_open = open_names.pop() != name
                parents[index], last_tag_index = open_elements[-1], index
            elif name:
                while (
                    name in IMPLIED_END_TAGS
                    and open_names[-1] in IMPLIED_END_TAGS[name]
                ):
                    open_counts[open_names.pop()] -= 1
                    ends[open_elements.pop()] = index
                parents[index], last_tag_index = open_elements[-1], index
                for rule in tag.rules:
                    matches_by_rule[rule].append(index)
                if tag.raw_text:
                    texts[index] = tag.raw_text.replace("&", "&amp;")
                if tag.is_empty:
                    ends[index] = index
                else:
                    open_elements.append(index)
                    open_names.append(name)
                    open_counts[name] += 1
            elif last_tag_index is not None:
                # Merge the text on either side of a comment into one text node.
                texts[last_tag_index], texts[index] = (
                    texts[last_tag_index] + texts[index],
                    "",
                )

    def take(self, spec: ExtractionSpec, element: int, end: int):
        if type(spec) is Rule:
            return self._matches(spec, element, end)
        if type(spec) is str:
            return self._read(spec, element, end)
        if callable(spec):
            return spec(self._read(TEXT, element, end))
        return tuple([self.take(field, element, end) for field in spec.values()])

    def _matches(self, rule: Rule, element: int, end: int):
        matches, values = self.found[rule], []
        for i in range(bisect_right(matches, element), len(matches)):
            match = matches[i]
            if match >= end:
                break
            if rule.child and self.parents[match] != element:
                continue
            match_end = self.ends[match]
            if rule.with_siblings:
                match_end = min(
                    end, self.ends[self.parents[match]], *matches[i + 1 : i + 2]
                )
            value = self.take(rule.take, match, match_end)
            if not rule.every:
                return value
            values.append(value)
        return values if rule.every else None

    def _read(self, spec: str, element: int, end: int) -> str | list[str] | None:
        if spec == LEAD:
            return (
                unescape(self.texts[element]).strip(WHITE_SPACE)
                if end > element
                else ""
            )
        if spec == TEXT:
            return "".join(map(unescape, self.texts[element:end])).strip(WHITE_SPACE)
        if spec == TEXT_NODES:
            closing_indices = (
                i
                for i in range(element + 1, end)
                if self.tags[i].is_end or self.tags[i].is_empty
            )
            text_indices = [
                element,
                *(i for i in closing_indices if self.parents[i] == element),
            ]
            return [
                unescape(self.texts[i]).strip(WHITE_SPACE)
                for i in text_indices
                if self.texts[i] and i < end
            ]
        value = self.tags[element].attributes.get(spec[1:].lower())
        return value and value.strip(WHITE_SPACE)


def _slice_batches(
    batches: Iterator[pa.RecordBatch], html: str
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Split batches into slices of about `SLICE_BYTES` of HTML and yield each slice with its pages as strings."""
    for batch in batches:
        texts, size = [], 0
        for end, page in enumerate(batch.column(html), start=1):
            texts.append(page.as_py() or "")
            size += len(texts[-1])
            if size >= SLICE_BYTES or end == len(batch):
                yield batch[end - len(texts) : end], texts
                texts, size = [], 0


def extract(
    pages: DataFrame, html: str, output_column: str, take: ExtractionSpec
) -> DataFrame:
    """Replace the `html` column with `output_column`, which holds the values that `take` extracts from each page.

    Values are entity-decoded and trimmed. Null is treated as an empty page. Tags inside comments, scripts and styles
    are ignored, an unclosed element ends with its parent, and malformed markup never fails the job.

    Worker memory depends on the largest page, not the number of pages. To ensure this, `PAGE_BATCH_CONF` is applied
    unless the session already sets an Arrow batch size. It stays set because the result is evaluated lazily.
    """
    apply_default_config(pages.sparkSession, PAGE_BATCH_CONF)
    value_type = _arrow_type(take)
    passthrough_fields = [field for field in pages.schema if field.name != html]

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tag_cache = _TagCache(take)
        for batch, texts in _slice_batches(batches, html):
            parsed_pages = (_Page(text, tag_cache) for text in texts)
            values = [
                page.take(take, _DOCUMENT, len(page.tags)) for page in parsed_pages
            ]
            yield batch.append_column(
                output_column, pa.array(values, value_type)
            ).drop_columns(html)

    return pages.mapInArrow(
        extract_batches,
        StructType(
            [
                *passthrough_fields,
                StructField(output_column, from_arrow_type(value_type)),
            ]
        ),
    )


def apply_rules(pages: DataFrame, html: str, rules: Mapping[str, Rule]) -> DataFrame:
    """Return one row per page, rule and extracted value, with `rule`, `item_no` and `value` replacing `html`.

    A first-match rule always produces a row, with an empty value if nothing matched.
    """
    map_args = []
    for name, rule in rules.items():
        field_ref = f"_found.`{name}`"
        map_args += [
            literal(name),
            (
                array_or_empty(f"array_compact({field_ref})")
                if rule.every
                else f"array(nvl({field_ref}, ''))"
            ),
        ]
    passthrough_columns = [column for column in pages.columns if column != html]
    return (
        extract(pages, html, "_found", rules)
        .selectExpr(
            *passthrough_columns,
            f"explode(map({', '.join(map_args)})) AS (rule, items)",
        )
        .selectExpr(
            *passthrough_columns, "rule", "posexplode(items) AS (position, value)"
        )
        .selectExpr(*passthrough_columns, "rule", "position + 1 AS item_no", "value")
    )
