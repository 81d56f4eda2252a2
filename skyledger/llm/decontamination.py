"""Finding benchmark items in documents, re-parameterised ones included.

Numbers, names and units are replaced with typed placeholders, which turns a
question into its template. Windows of five template words are hash-joined
between items and documents. Where a shared window has placeholders, the values
behind them are compared: a copy with new values still replaces each value of
the item by one value throughout, and chance matches don't.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.expressions import BLANK, let

WINDOW = 5
# Share of an item's windows a document must hold.
MIN_SHARE = 0.75
# Item windows that are broadcast, at about 100 bytes each; more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000
# Words by which parts of one copy may be shifted against each other.
REACH = 100

# Units of measure and currency that take a placeholder when they follow a number.
UNITS = (
    "mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hours minutes seconds days weeks months years "
    "meters metres miles feet inches grams kilograms pounds liters litres dollars euros cents percent"
).split()

NUMBER = r"[+-]?[$€£]?\d[\d.,:/]*%?"
# Common words that begin sentences in English, German, French and Spanish. Words that are also names aren't listed.
COMMON = (
    "About After All Also Although And Any Are As At Because Before Both But By Calculate Can Compute Consider Could "
    "Determine Did Do Does During Each Every Find For From Given Has Have He Her Here His How However If In Is It Its Let "
    "Many More Most My No Not Now Of On Once One Only Or Other Our She Should Since So Some Suppose Than That The Their "
    "Then There These They This Those To Two Under Was We Were What When Where Which While Who Whose Why With Would Yes "
    "You Your "
    "Aber Alle Als Am Auf Aus Bei Berechne Bis Da Damit Dann Das Dass Dem Der Des Die Dies Diese Dieser Ein Eine Einem "
    "Einen Einer Er Es Für Hat Ich Ihr Im Ist Jede Jeder Kein Man Mit Nach Nicht Nun Nur Ob Oder Sein Seine Sie Sind Um "
    "Und Von Vor Wann War Warum Was Welche Welcher Wenn Wer Wie Wieviel Wir Wird Wo Zu Zum Zur Zwei "
    "Après Au Aux Avec Avant Ce Ces Cette Chaque Combien Comme Comment Dans De Depuis Deux Du Elles En Est Et Il Ils "
    "Je Leur Lorsque Mais Nous On Ou Où Par Pendant Pour Pourquoi Quand Que Quel Quelle Qui Sa Sans Si Sur Tous "
    "Un Une Vous "
    "Ahora Antes Aunque Cada Como Con Cuando Cuántas Cuántos Cuál Cómo Del Desde Después Dos Ellos Entre Es Esta "
    "Este Hay Lo Más No Para Pero Por Porque Qué Quién Se Según Sin Sobre Sus También Todos Uno Y"
).split()
# Any other capitalised word is taken for a name. The word alone decides, so a copy gets the same template anywhere.
NAME = rf"(?=\p{{Lu}})(?<!\S)(?!(?:{'|'.join(sorted(set(COMMON)))})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+"


def _templated(text: Column) -> Column:
    """The text with placeholders, each followed by its value: ``\\u0001N`` number, ``U`` unit, ``P`` name."""
    mark = "\u0001"
    named = F.regexp_replace(text, NAME, f"{mark}P$0")
    out = F.regexp_replace(named, rf"(?<![^\s(])({NUMBER}) ({'|'.join(UNITS)})(?![^\s.,;:!?)])", f"{mark}N$1 {mark}U$2")
    out = F.regexp_replace(out, rf"(?<![^\s(])({NUMBER})(?=[\s.,;:!?)]|$)", f"{mark}N$1")
    return F.when(text.rlike(r"\d"), out).otherwise(named)


def template_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (key, at, window, slots): the hash of every run of five template words and the values it holds.

    ``slots`` lists the placeholder values of the window, or is null without
    any. The template of a window of fewer than three plain words says too
    little, so such a window is hashed with its values, and its ``slots`` are
    empty. A text of fewer than five words is one window.
    """
    words = F.filter(F.split(F.lower(_templated(F.col(text))), f"{BLANK}+"), lambda w: w != "")
    is_slot = lambda x: F.startswith(x, F.lit("\u0001"))

    def windows(w: Column, kinds: Column, marks: Column) -> Column:
        hashed = lambda x, i: F.xxhash64(*[F.get(x, i + k) for k in range(WINDOW)]).alias("window")
        room = F.greatest(F.least(F.size(w), F.lit(WINDOW)) - 3, F.lit(0))
        none, empty = F.lit(None).cast("array<string>"), F.array().cast("array<string>")

        def one(i: Column) -> Column:
            n = sum((F.get(marks, i + k) for k in range(1, WINDOW)), F.get(marks, i))
            values = F.filter(F.slice(w, i + 1, WINDOW), is_slot)
            telling = F.when(n == 0, F.struct(hashed(w, i), none.alias("slots")))
            telling = telling.when(n <= room, F.struct(hashed(kinds, i), values.alias("slots")))
            return telling.otherwise(F.struct(hashed(w, i), empty.alias("slots")))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - WINDOW, F.lit(0))), one)

    kinds = lambda w: F.transform(w, lambda x: F.when(is_slot(x), F.substring(x, 1, 2)).otherwise(x))
    marks = lambda w: F.concat(F.transform(w, lambda x: is_slot(x).cast("int")), F.array_repeat(F.lit(0), WINDOW - 1))
    spans = let(words, lambda w: let(kinds(w), lambda k: let(marks(w), lambda m: windows(w, k, m))))
    filled = docs.where(F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    return filled.select(F.col(key).alias("key"), F.posexplode(spans).alias("at", "w")).select("key", "at", "w.window", "w.slots")


def _share(found: Column) -> Column:
    """The part of an item's windows that is found: of all, or of those with a telling template if these are the most.

    ``found`` counts the windows found; ``literal`` of them were compared with their values.
    """
    templates = F.when(F.col("telling") * 2 > F.col("size"), (found - F.col("literal")) / F.col("telling"))
    return F.greatest(found / F.col("size"), templates)


def _agree(values: Column) -> Column:
    """Whether each value of the item stands for one value in the document; two may stand for the same."""
    return F.size(F.array_distinct(F.transform(values, lambda v: v["a"]))) == F.size(values)


def _places(candidates: DataFrame) -> DataFrame:
    """Rows (key, item, size, telling, literal, plain, windows, values): the windows with values that one place of a document holds.

    Windows at the same distance from their place in the item form a stretch. A
    place is a stretch and those around it that don't contradict its values, so
    words put in or left out don't break it. If no values of the document
    contradict each other, all of it is one place.
    """
    group = ["key", "item", "size", "telling", "literal", "plain"]
    pair = lambda z: F.struct(z["item_slots"].alias("a"), z["slots"].alias("b"))
    rows = (
        candidates.select("*", F.explode_outer("valued").alias("v"))
        .select(*group, "v.window", "v.seen", F.explode_outer("v.of_item").alias("i"))
        .select(*group, "window", "i", F.explode_outer("seen").alias("d"))
        .withColumn("pairs", F.transform(F.arrays_zip("i.item_slots", "d.slots"), pair))
    )
    # Without a shift, the row stands for the whole document.
    shifts = F.explode(F.array(F.col("d.at") - F.col("i.item_at"), F.lit(None)))
    stretches = rows.select("*", shifts.alias("shift")).groupBy(*group, "shift").agg(
        F.collect_set("window").alias("windows"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("values")
    )
    near = Window.partitionBy("key", "item").orderBy("shift").rangeBetween(-REACH, REACH)
    off = lambda x: F.abs(x["shift"] - F.col("shift")).alias("off")
    nearest = F.array_sort(F.transform("around", lambda x: F.struct(off(x), x["windows"].alias("windows"), x["values"].alias("values"))))

    def add(place: Column, x: Column) -> Column:
        values = F.array_union(place["values"], x["values"])
        joined = F.struct(F.array_union(place["windows"], x["windows"]).alias("windows"), values.alias("values"))
        return F.when(_agree(values), joined).otherwise(place)

    sound = stretches.where(_agree(F.col("values")))
    places = sound.withColumn("around", F.collect_list(F.struct("shift", "windows", "values")).over(near))
    return places.select(*group, F.aggregate(nearest, F.struct("windows", "values"), add).alias("p")).select(*group, "p.*")


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Rows (doc_id, item_id, share, altered) for documents that hold a benchmark item.

    ``share`` is the part of the item's windows found in the document;
    ``altered`` tells that some of its values differ. Values are compared place
    by place, and the best place counts. Null, empty and blank texts on either
    side match nothing, and repeated rows count once.
    """
    items = template_windows(benchmark, item_id, item_text).withColumnsRenamed({"key": "item", "slots": "item_slots", "at": "item_at"})
    items = items.groupBy("item", "window").agg(F.collect_set(F.struct("item_at", "item_slots")).alias("of_item"))
    literal = lambda slots: F.coalesce(F.size(slots) == 0, F.lit(False))
    telling = F.count_if(~F.exists("of_item", lambda i: literal(i["item_slots"])))
    sizes = items.groupBy("item").agg(F.count(F.lit(1)).alias("size"), telling.alias("telling"))
    small = items.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    found = template_windows(docs, doc_id, text).join(F.broadcast(items) if small else items, "window")
    # One row per document, item and window, with all places of the values it holds.
    hits = found.groupBy("key", "item", "window").agg(
        F.first("of_item").alias("of_item"),
        F.collect_list(F.when(F.size("slots") > 0, F.struct("at", "slots"))).alias("seen"),
        F.max(literal(F.col("slots"))).alias("literal"),
    )
    per_item = hits.groupBy("key", "item").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if("literal").alias("literal"),
        F.collect_list(F.when(F.size("seen") > 0, F.struct("window", "of_item", "seen"))).alias("valued"),
    )
    candidates = per_item.join(sizes, "item").where(_share(F.col("hits")) >= min_share)
    places = _places(candidates.withColumn("plain", F.col("hits") - F.size("valued")))
    share = _share(F.col("plain") + F.size("windows"))
    same = ~F.exists("values", lambda v: v["a"] != v["b"])
    best = places.select("key", "item", F.struct(share.alias("share"), same.alias("same")).alias("place"))
    best = best.where(F.col("place.share") >= min_share).groupBy("key", "item").agg(F.max("place").alias("place"))
    return best.select(
        F.col("key").alias("doc_id"), F.col("item").alias("item_id"), "place.share", (~F.col("place.same")).alias("altered")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, benchmark, doc_id, text).select(F.col("doc_id").alias("_held")).distinct()
    return docs.join(found, F.col(doc_id) == F.col("_held"), "left_anti")
