"""Rider and card queries: counts, balances, histories and per-card profiles.

A lookup the service answers for one key becomes an operator over all keys with
the key as an optional filter.  Per-card top-k uses ``row_number`` windows,
which Spark plans with a map-side ``WindowGroupLimit``, so a heavily used card
never ships more than k rows per task into the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.columns import draw, full_name, is_status_active, iso_time, money_sum, zero_as_null
from farebox.operators.common import running_sum
from farebox.schemas import MONEY
from farebox.sources.sinks import as_json

#: Mean radius of the Earth in kilometres.
EARTH_KM = 6371.0


def user_count(users: DataFrame) -> DataFrame:
    """Number of registered users (0 for an empty table)."""
    return users.agg(F.count(F.lit(1)).alias("total_users"))


USER_COUNT_SQL = "SELECT count(*) AS total_users FROM users"


def active_user_count(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Exact number of existing users holding at least one card with status exactly ``active``.

    Owners are de-duplicated map-side before the shuffle, so a user holding
    very many cards costs one row per task; users is unique, so the semi-join
    count needs no further distinct.
    """
    owners = cards.filter(is_status_active("status") & F.col("user_id").isNotNull()) \
        .select("user_id").distinct()
    return users.select("user_id").join(owners, "user_id", "left_semi") \
        .agg(F.count(F.lit(1)).alias("active_users_count"))


ACTIVE_USER_COUNT_SQL = """
SELECT count(*) AS active_users_count FROM users u
WHERE EXISTS (SELECT 1 FROM cards c WHERE c.user_id = u.user_id AND c.status = 'active')
"""


def latest_user(users: DataFrame) -> DataFrame:
    """The newest user (NULL registration counts as newest, ties by highest id)."""
    return (users.orderBy(F.desc_nulls_first("registration_date"), F.desc("user_id")).limit(1)
            .select("user_id", full_name("first_name", "last_name").alias("full_name")))


LATEST_USER_SQL = """
SELECT user_id,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            ELSE concat_ws(' ', first_name, last_name) END AS full_name
FROM users ORDER BY registration_date DESC NULLS FIRST, user_id DESC LIMIT 1
"""


def users_without_cards(users: DataFrame, cards: DataFrame) -> DataFrame:
    """Registered users that no card names as its owner."""
    owners = cards.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    return users.join(owners, "user_id", "left_anti").select(
        "user_id", full_name("first_name", "last_name").alias("full_name"), "registration_date")


USERS_WITHOUT_CARDS_SQL = """
SELECT user_id,
       CASE WHEN first_name IS NULL AND last_name IS NULL THEN NULL
            ELSE concat_ws(' ', first_name, last_name) END AS full_name,
       registration_date
FROM users u WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.user_id = u.user_id)
"""


def card_balance(cards: DataFrame, card_id: int | None = None) -> DataFrame:
    """Stored balance, last use and status of every card (or of one card), whatever its status."""
    out = cards.select("card_id", "balance", "last_used_date", "status")
    return out if card_id is None else out.filter(F.col("card_id") == F.lit(card_id))


CARD_BALANCE_SQL = "SELECT card_id, balance, last_used_date, status FROM cards"


def recharge_history(recharges: DataFrame, k: int = 10, card_id: int | None = None) -> DataFrame:
    """The k latest recharges of every card id seen in recharges, newest first."""
    if card_id is not None:
        recharges = recharges.filter(F.col("card_id") == F.lit(card_id))
    w = Window.partitionBy("card_id").orderBy(F.desc("recharge_timestamp"), F.desc("recharge_id"))
    return (recharges.withColumn("position", F.row_number().over(w))
            .filter(F.col("position") <= k)
            .select("recharge_id", "card_id", "amount", "recharge_timestamp",
                    F.col("position").cast("int").alias("position")))


RECHARGE_HISTORY_SQL = """
SELECT recharge_id, card_id, amount, recharge_timestamp, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY card_id
                               ORDER BY recharge_timestamp DESC, recharge_id DESC) AS position
  FROM recharges) WHERE position <= 10
"""


def card_trips(trips: DataFrame, cards: DataFrame, stations: DataFrame, fares: DataFrame,
               k: int = 10, card_id: int | None = None) -> DataFrame:
    """The k latest trips of every known card with station names and fare (0 shown as NULL).

    The top-k runs first so the joins only see k rows per card.
    """
    if card_id is not None:
        trips = trips.filter(F.col("card_id") == F.lit(card_id))
    w = Window.partitionBy("card_id").orderBy(F.desc("boarding_time"), F.desc("trip_id"))
    top = (trips.select("trip_id", "card_id", "boarding_station_id", "disembarking_station_id",
                        "boarding_time", "disembarking_time", "is_transfer", "fare_id")
           .withColumn("position", F.row_number().over(w)).filter(F.col("position") <= k)
           .join(cards.select("card_id"), "card_id", "left_semi"))
    names = stations.select("station_id", "name")
    b = names.select(F.col("station_id").alias("boarding_station_id"),
                     F.col("name").alias("boarding_station_name"))
    d = names.select(F.col("station_id").alias("disembarking_station_id"),
                     F.col("name").alias("disembarking_station_name"))
    return (top.join(b, "boarding_station_id", "left").join(d, "disembarking_station_id", "left")
            .join(fares.select("fare_id", "value"), "fare_id", "left")
            .select("trip_id", "card_id", F.col("position").cast("int").alias("position"),
                    "boarding_station_id", "boarding_station_name", "disembarking_station_id",
                    "disembarking_station_name", "boarding_time", "disembarking_time", "is_transfer",
                    zero_as_null("value").cast(MONEY).alias("fare")))


CARD_TRIPS_SQL = """
WITH ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.card_id
                                 ORDER BY t.boarding_time DESC, t.trip_id DESC) AS position
  FROM trips t WHERE t.card_id IN (SELECT card_id FROM cards))
SELECT r.trip_id, r.card_id, CAST(r.position AS INTEGER) AS position,
       r.boarding_station_id, bs.name AS boarding_station_name,
       r.disembarking_station_id, ds.name AS disembarking_station_name,
       r.boarding_time, r.disembarking_time, r.is_transfer, nullif(f.value, 0) AS fare
FROM ranked r
LEFT JOIN stations bs ON bs.station_id = r.boarding_station_id
LEFT JOIN stations ds ON ds.station_id = r.disembarking_station_id
LEFT JOIN fares f ON f.fare_id = r.fare_id
WHERE r.position <= 10
"""


def card_documents(cards: DataFrame, recharges: DataFrame, trips: DataFrame, stations: DataFrame,
                   fares: DataFrame) -> DataFrame:
    """One JSON document per card: its balance, and its latest recharges and trips, newest first."""
    def newest_first(rows: DataFrame, name: str, columns: list[str]) -> DataFrame:
        # The histories hold a fixed number of rows per card, so a card's list is small.
        entry = F.struct(*[iso_time(c).alias(c) if c.endswith(("_time", "_timestamp")) else F.col(c) for c in columns])
        return (rows.groupBy("card_id").agg(F.sort_array(F.collect_list(F.struct("position", entry.alias("entry")))).alias(name))
                .select("card_id", F.col(f"{name}.entry").alias(name)))

    history = newest_first(recharge_history(recharges), "history", ["recharge_id", "card_id", "amount", "recharge_timestamp"])
    latest = newest_first(card_trips(trips, cards, stations, fares), "trips", [
        "trip_id", "card_id", "boarding_station_id", "disembarking_station_id", "boarding_station_name",
        "disembarking_station_name", "boarding_time", "disembarking_time", "is_transfer", "fare"])
    full = (card_balance(cards).withColumn("last_used_date", iso_time("last_used_date"))
            .join(history, "card_id", "left").join(latest, "card_id", "left")
            .withColumn("history", F.coalesce("history", F.array())).withColumn("trips", F.coalesce("trips", F.array())))
    return as_json(full, full.columns).select("card_id", "json")


def sample_funded_cards(cards: DataFrame, n: int = 50, min_balance: float = 2000,
                        seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct random active cards with balance at least ``min_balance``.

    The draw orders eligible cards by a seeded hash of the id and takes the
    first ``n`` (a distributed top-n, no full sort), so the same seed gives the
    same cards.  Raises ``ValueError`` when fewer than ``n`` cards are eligible
    (checked with a count bounded by ``n``).
    """
    eligible = cards.filter(is_status_active("status") & (F.col("balance") >= F.lit(min_balance)))
    if eligible.limit(n).count() < n:
        raise ValueError(f"fewer than {n} active cards hold at least {min_balance}")
    return (eligible.select("card_id", draw(seed, F.col("card_id")).alias("_draw"))
            .orderBy("_draw", "card_id").limit(n).select("card_id"))


def card_activity_summary(cards: DataFrame, trips: DataFrame, recharges: DataFrame) -> DataFrame:
    """Per known card: trips, completed trips, recharges, money loaded and last boarding."""
    t = trips.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("disembarking_time").isNotNull()).alias("completed_trips"),
        F.max("boarding_time").alias("last_boarding_time"))
    r = recharges.groupBy("card_id").agg(F.count(F.lit(1)).alias("recharges"),
                                         F.sum("amount").alias("recharged_amount"))
    return (cards.select("card_id").join(t, "card_id", "left").join(r, "card_id", "left")
            .select("card_id", F.coalesce("trips", F.lit(0)).alias("trips"),
                    F.coalesce("completed_trips", F.lit(0)).alias("completed_trips"),
                    F.coalesce("recharges", F.lit(0)).alias("recharges"),
                    F.coalesce("recharged_amount", F.lit(0)).cast("decimal(22,2)").alias("recharged_amount"),
                    "last_boarding_time"))


CARD_ACTIVITY_SUMMARY_SQL = """
SELECT c.card_id, coalesce(t.trips, 0) AS trips, coalesce(t.completed_trips, 0) AS completed_trips,
       coalesce(r.recharges, 0) AS recharges, coalesce(r.recharged_amount, 0) AS recharged_amount,
       t.last_boarding_time
FROM cards c
LEFT JOIN (SELECT card_id, count(*) AS trips,
                  count(*) FILTER (WHERE disembarking_time IS NOT NULL) AS completed_trips,
                  max(boarding_time) AS last_boarding_time
           FROM trips GROUP BY card_id) t ON t.card_id = c.card_id
LEFT JOIN (SELECT card_id, count(*) AS recharges, sum(amount) AS recharged_amount
           FROM recharges GROUP BY card_id) r ON r.card_id = c.card_id
"""


def inactive_card_balances(cards: DataFrame) -> DataFrame:
    """Cards that cannot travel (status not exactly ``active``), by stored status."""
    return (cards.filter(~is_status_active("status")).groupBy("status")
            .agg(F.count(F.lit(1)).alias("cards"), money_sum("balance").alias("total_balance")))


INACTIVE_CARD_BALANCES_SQL = """
SELECT status, count(*) AS cards, coalesce(sum(balance), 0) AS total_balance
FROM cards WHERE status IS DISTINCT FROM 'active' GROUP BY status
"""


def blocked_cards(cards: DataFrame, trips: DataFrame) -> DataFrame:
    """Cards holding open trips, with the count and the oldest open trip."""
    open_trips = (trips.filter(F.col("disembarking_time").isNull()).groupBy("card_id")
                  .agg(F.count(F.lit(1)).alias("open_trips"),
                       F.min(F.struct("boarding_time", "trip_id")).alias("oldest")))
    return (open_trips.join(cards.select("card_id", F.col("status").alias("card_status")), "card_id", "left")
            .select("card_id", "card_status", "open_trips",
                    F.col("oldest.trip_id").alias("oldest_open_trip_id"),
                    F.col("oldest.boarding_time").alias("oldest_boarding_time")))


BLOCKED_CARDS_SQL = """
SELECT o.card_id, c.status AS card_status, o.open_trips, o.oldest_open_trip_id, o.oldest_boarding_time
FROM (SELECT card_id, count(*) AS open_trips,
             arg_min(trip_id, (boarding_time, trip_id)) AS oldest_open_trip_id,
             min(boarding_time) AS oldest_boarding_time
      FROM trips WHERE disembarking_time IS NULL GROUP BY card_id) o
LEFT JOIN cards c ON c.card_id = o.card_id
"""


def _entries(cards: DataFrame, recharges: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Money in and out of known cards.

    Recharges come in as stored; each finished trip goes out at its end time
    for the value of its stored fare (0 when the fare is unknown).
    """
    credits = recharges.select("card_id", F.lit("recharge").alias("kind"),
                               F.col("recharge_id").alias("entry_id"),
                               F.col("recharge_timestamp").alias("entry_time"), "amount")
    debits = (trips.filter(F.col("disembarking_time").isNotNull())
              .select("card_id", "trip_id", "disembarking_time", "fare_id")
              .join(fares.select("fare_id", "value"), "fare_id", "left")
              .select("card_id", F.lit("trip").alias("kind"), F.col("trip_id").alias("entry_id"),
                      F.col("disembarking_time").alias("entry_time"),
                      (-F.coalesce(F.col("value"), F.lit(0))).cast(MONEY).alias("amount")))
    return credits.unionByName(debits).join(cards.select("card_id"), "card_id", "left_semi")


def card_balance_history(cards: DataFrame, recharges: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """End-of-day balance of every card, from its ledger, beside what the stored balance leaves unexplained.

    A row holds for its ``day`` and the days after it, up to the day before
    ``next_day``.  Entries are summed by card and day before anything is
    ordered, so a window holds one row per day of a card.
    """
    days = (_entries(cards, recharges, trips, fares).groupBy("card_id", F.to_date("entry_time").alias("day"))
            .agg(F.sum("amount").alias("net_change")))
    along = Window.partitionBy("card_id").orderBy("day")
    everyone = cards.select("card_id", F.col("balance").alias("_stored")).join(days, "card_id", "left")
    total = F.coalesce(F.sum("net_change").over(Window.partitionBy("card_id")), F.lit(0))
    return everyone.select(
        "card_id", "day", F.lead("day").over(along).alias("next_day"),
        F.coalesce("net_change", F.lit(0)).cast("decimal(22,2)").alias("net_change"),
        F.coalesce(F.sum("net_change").over(along), F.lit(0)).cast("decimal(22,2)").alias("balance"),
        (F.col("_stored") - total).cast("decimal(22,2)").alias("unexplained"))


def card_ledger(cards: DataFrame, recharges: DataFrame, trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Chronological money ledger per known card with a running net.

    The running net is an exact prefix sum split by day (:func:`running_sum`),
    so a card with a huge history is spread over many tasks.
    """
    return running_sum(_entries(cards, recharges, trips, fares), "card_id", F.to_date("entry_time"),
                       [F.col("entry_time"), F.col("kind"), F.col("entry_id")], "amount", "running_net") \
        .select("card_id", "kind", "entry_id", "entry_time", "amount", "running_net")


CARD_LEDGER_SQL = """
WITH e AS (
  SELECT card_id, 'recharge' AS kind, recharge_id AS entry_id, recharge_timestamp AS entry_time, amount
  FROM recharges
  UNION ALL
  SELECT t.card_id, 'trip', t.trip_id, t.disembarking_time, CAST(-coalesce(f.value, 0) AS DECIMAL(12,2))
  FROM trips t LEFT JOIN fares f ON f.fare_id = t.fare_id WHERE t.disembarking_time IS NOT NULL)
SELECT card_id, kind, entry_id, entry_time, amount,
       sum(amount) OVER (PARTITION BY card_id ORDER BY entry_time, kind, entry_id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_net
FROM e WHERE card_id IN (SELECT card_id FROM cards)
"""


CARD_BALANCE_HISTORY_SQL = """
WITH d AS (SELECT card_id, CAST(entry_time AS DATE) AS day, sum(amount) AS net_change
           FROM (""" + CARD_LEDGER_SQL + """) GROUP BY ALL)
SELECT c.card_id, d.day, lead(d.day) OVER w AS next_day, coalesce(d.net_change, 0) AS net_change,
       coalesce(sum(d.net_change) OVER w, 0) AS balance,
       c.balance - coalesce(sum(d.net_change) OVER (PARTITION BY c.card_id), 0) AS unexplained
FROM cards c LEFT JOIN d ON d.card_id = c.card_id WINDOW w AS (PARTITION BY c.card_id ORDER BY d.day)
"""


def cloned_cards(trips: DataFrame, stations: DataFrame, max_kmh: float = 100.0) -> DataFrame:
    """Trips boarded too far from the card's previous boarding to get there at ``max_kmh``: the card may be copied.

    Distances are along a sphere, between boarding stations with known
    coordinates; other trips are passed over.  Each day of a card is compared on
    its own, and its first trip with the last one of the day before that.
    """
    places = stations.select(F.col("station_id").alias("boarding_station_id"), F.radians(zero_as_null("latitude")).alias("_lat"),
                             F.radians(zero_as_null("longitude")).alias("_lon")).filter("_lat IS NOT NULL AND _lon IS NOT NULL")
    t = (trips.select("trip_id", "card_id", "boarding_station_id", "boarding_time").join(places, "boarding_station_id")
         .withColumn("_day", F.to_date("boarding_time")).withColumn("_here", F.struct("boarding_time", "trip_id", "_lat", "_lon")))
    days = t.groupBy("card_id", "_day").agg(F.max("_here").alias("_last"))
    carried = days.select("card_id", "_day", F.lag("_last").over(Window.partitionBy("card_id").orderBy("_day")).alias("_carried"))
    within = Window.partitionBy("card_id", "_day").orderBy("boarding_time", "trip_id")
    pairs = (t.withColumn("_before", F.lag("_here").over(within)).join(carried, ["card_id", "_day"])
             .withColumn("_before", F.coalesce("_before", "_carried")).filter("_before IS NOT NULL"))
    half = lambda a, b: F.pow(F.sin((F.col(a) - F.col(b)) / 2), 2)
    chord = half("_lat", "_before._lat") + F.cos("_lat") * F.cos("_before._lat") * half("_lon", "_before._lon")
    return (pairs.select("trip_id", F.col("_before.trip_id").alias("previous_trip_id"), "card_id",
                         (2 * EARTH_KM * F.asin(F.least(F.sqrt(chord), F.lit(1.0)))).alias("distance_km"),
                         (F.timestamp_diff("MICROSECOND", F.col("_before.boarding_time"), F.col("boarding_time")) / 60_000_000).alias("minutes"))
            .filter(F.col("distance_km") > F.col("minutes") / 60 * max_kmh))


CLONED_CARDS_SQL = """
WITH t AS (SELECT trip_id, card_id, boarding_time, radians(latitude) AS lat, radians(longitude) AS lon
           FROM trips JOIN stations ON station_id = boarding_station_id WHERE latitude <> 0 AND longitude <> 0),
p AS (SELECT *, lag(trip_id) OVER w AS previous, lag(boarding_time) OVER w AS before, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0
      FROM t WINDOW w AS (PARTITION BY card_id ORDER BY boarding_time, trip_id)),
d AS (SELECT trip_id, previous, card_id, (epoch_us(boarding_time) - epoch_us(before)) / 60000000 AS minutes,
             2 * 6371 * asin(sqrt(sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2)) AS distance_km
      FROM p WHERE previous IS NOT NULL)
SELECT trip_id, previous AS previous_trip_id, card_id, distance_km, minutes FROM d WHERE distance_km > minutes / 60 * 100
"""
