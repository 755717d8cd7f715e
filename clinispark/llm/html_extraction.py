"""Main text of web pages: site templates are found as subtrees that recur over a host's pages."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinispark.llm.frames import column, others, stored, with_computed
from clinispark.llm.html_tree import Tree, attributes

#: Elements that can be part of a site's template; text blocks such as paragraphs never are on their own.
CONTAINERS = frozenset("aside details dialog div dl figure footer form header menu nav ol section table ul".split())
#: Elements that never hold article text.
NEVER_TEXT = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head iframe input label map menu nav noembed "
    "noframes noscript object option script search select style svg template textarea title video xmp".split())
#: Words in class names, ids and roles of page furniture.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination paywall popup promo promos promotion related "
    "replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription "
    "toolbar widget".split())
#: Words that say nothing about the content, only how it is laid out.
LAYOUT = frozenset(
    "area articles bar block body bottom box button buttons container content form group head header holder icon "
    "icons inner item items label left link links list main outer panel post posts right row section site slot title "
    "to top unit widgets wrap wrapper".split())
FURNITURE_ONLY = FURNITURE | LAYOUT
#: Names that begin so describe the page (``has-sidebar``) or its subject (``category-social``), not the element.
NOT_ITSELF = re.compile(r"(has|no|with|without|is|category|tag|topic|format|type|status)[-_]")


def is_furniture(name: str, tag: str, in_article: bool = False) -> bool:
    """Whether an element is page furniture by its name, role, class or id.

    Articles and what they hold need a label that is about furniture as a
    whole (``ad``, ``share-buttons``), as their labels may name their subject
    (``share-price``); elsewhere one such word is enough.
    """
    if name in NEVER_TEXT:
        return True
    found = attributes(tag) if tag else {}
    if "hidden" in found or found.get("aria-hidden") == "true":
        return True
    if name in ("html", "body", "main"):
        return False
    labels = f"{found.get('class', '')} {found.get('role', '')}"
    if name in CONTAINERS:  # the id of a heading or paragraph often repeats its words
        labels += f" {found.get('id', '')}"
    for label in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", labels).lower().split():
        words = re.findall("[a-z]+", label)
        if NOT_ITSELF.match(label) or FURNITURE.isdisjoint(words):
            continue
        if not (in_article or name == "article") or FURNITURE_ONLY.issuperset(words):
            return True
    return False


def main_text(html: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """The article of a page as one line per text block.

    Left out are the subtrees whose hash is in ``template`` and page furniture
    (menus, footers, forms, adverts, comments, ...).  All ``article`` elements
    that remain are taken, in page order, else ``main``, else the page.  A
    header belongs to the text only inside an article.
    """
    tree = Tree(html or "")
    names, known = tree.names, {}
    in_article = tree.inherited([n in ("article", "main") for n in names])
    dropped = []
    for element in zip(names, tree.tags, in_article):
        if element not in known:
            known[element] = is_furniture(*element)
        dropped.append(known[element])
    if template:
        dropped = [d or (x in template and n in CONTAINERS)
                   for d, x, n in zip(dropped, tree.digests, names)]
    dropped = tree.inherited(dropped)
    for kind in ("article", "main"):
        found = [i for i, n in enumerate(names) if n == kind and not dropped[i]]
        if found:
            return tree.text(dropped, found)
    return tree.text(tree.inherited([d or n == "header" for d, n in zip(dropped, names)]))


def host(url: Column) -> Column:
    """Lower-case host of a URL; null without one."""
    return F.lower(F.nullif(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def _subtrees(pages: DataFrame) -> DataFrame:
    """``page, host, subtree, around`` for the containers of each page, with the hash of what is around them.

    ``first`` is 1 where a subtree comes first on its page, else 0.  A row
    without a subtree stands for the page itself.  ``around`` is null for a
    container that holds over half of its page's text: that page is no sign of
    a template, but loses the container if other pages show it to be one.
    """
    def run(batches):
        for batch in batches:
            where, subtree, around, first = [], [], [], []
            for i, html in enumerate(batch.column("html").to_pylist()):
                tree, seen = Tree(html or ""), {None}
                where.append(i)
                subtree.append(None)
                around.append(0)
                first.append(1)
                for k, name in enumerate(tree.names):
                    if name in CONTAINERS and tree.lengths[k]:
                        where.append(i)
                        subtree.append(tree.digests[k])
                        around.append(tree.around(k) if 2 * tree.lengths[k] <= tree.lengths[0] else None)
                        first.append(int(tree.digests[k] not in seen))
                        seen.add(tree.digests[k])
            rows = pa.array(where, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("page").take(rows), batch.column("host").take(rows),
                 *(pa.array(x, pa.uint64()).view(pa.int64()) for x in (subtree, around)), pa.array(first, pa.int32())],
                ["page", "host", "subtree", "around", "first"])

    return pages.mapInArrow(run, "page long, host long, subtree long, around long, first int")


def site_templates(subtrees: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """``host, subtree`` of the subtrees in ``min_pages`` different surroundings and ``min_share`` of a host's pages.

    Copies of one page surround their parts alike and count once, so a copied
    article doesn't turn into a template.  The share keeps what some articles
    of a large host have in common, such as a quoted table.
    """
    counted = (subtrees.groupBy("host", "subtree", "around").agg(F.sum("first").alias("pages"))
               .groupBy("host", "subtree").agg(F.count("around").alias("n"), F.sum("pages").alias("pages")))
    # On smaller hosts ``min_pages`` is the larger share.
    large = (counted.where("subtree is null").where(F.col("pages") * min_share > min_pages)
             .select("host", (F.col("pages") * min_share).alias("least")))
    return (counted.where("subtree is not null").where(F.col("n") >= min_pages).join(large, "host", "left")
            .where(F.col("pages") >= F.coalesce("least", F.lit(0.0))).select("host", "subtree"))


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                      min_pages: int = 5, keep: list[str] | None = None, min_share: float = 0.2) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its code points.

    Element subtrees are hashed and counted per host; those that recur on
    ``min_pages`` or more pages of a host, and on at least ``min_share`` of all
    its pages, are deleted from its pages before the article is read (:func:`main_text`).  Character references are decoded,
    white space inside a block becomes one space, and blocks are joined by line
    feeds.  Counting works on hashes only, so a host of any size spreads over
    all tasks.

    A null, empty or wholly removed page has an empty text.  Pages without a
    host or key lose page furniture only.  Existing columns named like the new
    ones are replaced; ``keep`` names the others to return (default: all).
    """
    known = pages.select(column(key).alias("page"), F.xxhash64(host(column(url))).alias("host"),
                         column(html).alias("html"), host(column(url)).isNotNull().alias("has_host"))
    subtrees = stored(_subtrees(known.where("has_host and page is not null").select(
        F.xxhash64("page").alias("page"), "host", "html")), "page-subtrees")
    found = (subtrees.select("page", "host", "subtree").join(site_templates(subtrees, min_pages, min_share), ["host", "subtree"])
             .groupBy(F.col("page").alias("__page")).agg(F.array_join(F.collect_set("subtree"), ",").alias("__template")))
    kept = [c for c in others(pages, ["text", "n_chars"]) if keep is None or c in keep]
    joined = (pages.select(*(column(c) for c in dict.fromkeys([*kept, key, html])))
              .join(found, F.xxhash64(column(key)) == F.col("__page"), "left"))

    def compute(htmls, templates):
        texts = [main_text(h, {int(x) % (1 << 64) for x in t.split(",")} if t else frozenset())
                 for h, t in zip(htmls.to_pylist(), templates.to_pylist())]
        return texts, [len(t) for t in texts]

    return with_computed(joined, [html, "__template"], compute, "text string, n_chars long", kept)
