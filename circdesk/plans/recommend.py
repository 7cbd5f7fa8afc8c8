"""Book recommendations learned from who borrowed what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from circdesk.config import as_of_ts, checkpointed
from circdesk.operators.joins import skew_join

# Loans that a patron's own taste needs to weigh as much as what all patrons borrow.
PRIOR_LOANS = 20
# Places of each list of books that are copied to every task.
NEAR_PLACES = 1000


def _shelf(genre: str) -> Column:
    return F.coalesce(F.lower(F.trim(genre)), F.lit(""))


def _free(taken: Column, top: int) -> Column:
    """The first ``top`` places of a list that aren't among those taken."""
    return F.slice(F.array_except(F.sequence(F.lit(1), F.size(taken) + top), taken), 1, top)


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The ``top`` books of each patron; a book found twice counts with its higher score."""
    order = Window.partitionBy("patron_id").orderBy(F.desc("score"), "book_id")
    found = scored.groupBy("patron_id", "book_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def recommend_books(loans_clean: DataFrame, books_clean: DataFrame, as_of=None, top: int = 10, prior: int = PRIOR_LOANS,
                    near: int = NEAR_PLACES) -> DataFrame:
    """The ``top`` books for each borrowing patron that they haven't borrowed before ``as_of``, best first.

    A book's score is its number of borrowers, times how much more often than
    others the patron borrows from its genre.  Within a genre, books so rank
    alike for everybody: a patron's best ``top`` books of a genre are the first
    ones of its list that they haven't borrowed, and the best of all genres that
    they never borrow from are among the first such ones of the list of all
    books.  Candidates thus grow with patrons and their genres, not with patrons
    times books, and none is missed.

    A patron's titles are brought together once, as places in these lists.  The
    first ``near`` places of each list, where nearly all candidates are, are few
    enough to be copied to every task.
    """
    loans = loans_clean.where(F.col("loan_timestamp") < as_of_ts(as_of)).select("patron_id", "book_id")
    borrowed = checkpointed(loans.groupBy("patron_id", "book_id").agg(F.count(F.lit(1)).alias("loans")), "borrowed")
    borrowers = borrowed.groupBy("book_id").agg(F.count(F.lit(1)).alias("borrowers"), F.sum("loans").alias("loans"))
    books = checkpointed(borrowers.join(books_clean.select("book_id", _shelf("genre").alias("shelf")), "book_id"), "books")
    total = books.agg(F.sum("loans")).first()[0] or 1

    # Lists of books by borrowers: one for each genre and one of all books.
    of_shelf, popular = Window.partitionBy("shelf"), [F.desc("borrowers"), F.col("book_id")]
    books = checkpointed(books.select(
        "book_id", "borrowers", "shelf", F.sum("loans").over(of_shelf).alias("shelf_loans"),
        F.row_number().over(of_shelf.orderBy(*popular)).alias("place"), F.row_number().over(Window.orderBy(*popular)).alias("overall"),
    ), "lists")

    placed = skew_join(borrowed, books.select("book_id", "shelf", "place", "overall"), "book_id", "inner").drop("book_id")
    shelves = placed.repartition("patron_id").groupBy("patron_id", "shelf").agg(
        F.sum("loans").alias("liked"), F.collect_list("place").alias("taken"), F.collect_list("overall").alias("overall")
    )
    patrons = shelves.groupBy("patron_id").agg(
        F.sum("liked").alias("own"), F.flatten(F.collect_list("overall")).alias("taken"),
        F.collect_list(F.struct("shelf", "liked", _free(F.col("taken"), top).alias("places"))).alias("lists"),
    )
    # The list of all books has no name, and is read as if the patron never borrowed from the book's genre.
    all_books = F.struct(F.lit(None).cast("string").alias("shelf"), F.lit(0).cast("long").alias("liked"),
                         _free(F.col("taken"), top).alias("places"))
    wanted = patrons.select("patron_id", "own", F.inline(F.array_append("lists", all_books))).select(
        "patron_id", "own", "liked", F.col("shelf").alias("list"), F.explode("places").alias("at"))

    about = ("book_id", "borrowers", "shelf_loans")
    lists = books.select(F.col("shelf").alias("list"), F.col("place").alias("at"), *about).unionByName(
        books.select(F.lit(None).cast("string").alias("list"), F.col("overall").alias("at"), *about))
    taste = (F.col("liked") * total / F.col("shelf_loans") + prior) / (F.col("own") + prior)

    def scored(candidates: DataFrame, places: DataFrame) -> DataFrame:
        same = candidates["list"].eqNullSafe(places["list"]) & (candidates["at"] == places["at"])
        return candidates.join(places, same).select("patron_id", "book_id", (F.col("borrowers") * taste).alias("score"))

    first = checkpointed(lists.where(F.col("at") <= near), "first-places")
    best = _best(scored(wanted.where(F.col("at") <= near), first), top)
    best = best.unionByName(_best(scored(wanted.where(F.col("at") > near), lists.where(F.col("at") > near)), top))
    return _best(best, top).select("patron_id", "rank", "book_id", "score")
