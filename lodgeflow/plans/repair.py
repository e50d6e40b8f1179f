"""Repairs of a whole store: merged neighbourhood spellings, current hosts, withdrawn snapshots, erased hosts.

All write their tables aside and publish them with one append to the log, so a
failed run changes nothing that readers see.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow import schemas as S
from lodgeflow.operators import cleaning, merge
from lodgeflow.operators.history import effective_rows
from lodgeflow.operators.profile import fold_name
from lodgeflow.plans.load import (FIRST_SEEN, LATEST, check_before_publish, in_parallel, loaded_snapshots,
                                  persisted_new_tokens, remember_snapshots, remembered)
from lodgeflow.plans.store import ADDED, ALL, SAME, TableStore, Version
from lodgeflow.sources.tables import table_path


def kept_spellings(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Per named neighbourhood its fold and the row its group keeps: the one with most listings, then the smallest id."""
    used = fact.groupBy("neighbourhood_id").agg(F.count(F.lit(1)).alias("n"))
    named = dim.where("neighbourhood_name IS NOT NULL").join(used, "neighbourhood_id", "left").withColumn(
        "fold", fold_name(F.col("neighbourhood_name")))
    kept = named.groupBy("fold").agg(F.max_by(
        F.struct(F.col("neighbourhood_id").alias("kept_id"), F.col("neighbourhood_name").alias("kept_name")),
        F.struct(F.coalesce("n", F.lit(0)), -F.col("neighbourhood_id"))).alias("kept"))
    return named.join(kept, "fold").select("neighbourhood_id", "fold", "kept.*")


def merge_neighbourhoods(store: TableStore) -> Version:
    """Merges neighbourhoods whose names differ only in case, edge blanks or Unicode form.

    The fact and staging follow the kept row of each group. Rows without a name stay as they are, and
    so do fact rows whose neighbourhood has no row in the dimension.
    """
    base = store.current()
    old = store.tables(base)
    number = store.next_number()
    # As many rows as the dimension.
    groups = kept_spellings(old[S.NEIGHBOURHOODS], old[S.FACTS]).persist()

    def renamed(rows: DataFrame) -> DataFrame:
        names = rows.select("neighbourhood_name").where("neighbourhood_name IS NOT NULL").distinct().withColumn(
            "fold", fold_name(F.col("neighbourhood_name")))
        new = names.join(groups.select("fold", "kept_name").distinct(), "fold").select("neighbourhood_name", "kept_name")
        return rows.join(new, "neighbourhood_name", "left").withColumn(
            "neighbourhood_name", F.coalesce("kept_name", "neighbourhood_name")).select(*rows.columns)

    gone = groups.where("neighbourhood_id <> kept_id")
    fact = old[S.FACTS].join(gone.select("neighbourhood_id", "kept_id"), "neighbourhood_id", "left").withColumn(
        "neighbourhood_id", F.coalesce("kept_id", "neighbourhood_id"))
    try:
        in_parallel(
            lambda: store.write_table(number, S.NEIGHBOURHOODS, old[S.NEIGHBOURHOODS].join(
                gone, "neighbourhood_id", "left_anti")),
            lambda: store.write_table(number, S.STAGED, renamed(old[S.STAGED])),
            lambda: store.write_table(number, S.FACTS, fact),
            lambda: renamed(remembered(store, base, LATEST)).write.mode("overwrite").parquet(
                table_path(store.new_location(number), LATEST)),
            lambda: remembered(store, base, FIRST_SEEN).write.mode("overwrite").parquet(
                table_path(store.new_location(number), FIRST_SEEN)))
    finally:
        groups.unpersist()
    return store.publish(number, base, base.snapshot_date, "merge-neighbourhoods", SAME)


def update_fact_hosts(store: TableStore) -> Version:
    """Gives listings that changed hands the published token of their current host; all else stays as it is."""
    base, number = store.current(), store.next_number()
    old = store.tables(base)
    fact = merge.with_current_hosts(old[S.FACTS], old[S.STAGED], old[S.HOST_TOKENS], old[S.PSEUDO_HOSTS])
    in_parallel(
        lambda: store.write_table(number, S.FACTS, fact),
        *[lambda name=name: store.write_table(number, name, old[name]) for name in (S.STAGED, S.NEIGHBOURHOODS)],
        *[lambda name=name: remembered(store, base, name).write.mode("overwrite").parquet(
            table_path(store.new_location(number), name)) for name in (LATEST, FIRST_SEEN)])
    return store.publish(number, base, base.snapshot_date, "update-fact-hosts", SAME)


def withdraw_snapshot(store: TableStore, raw: DataFrame, d: dt.date) -> Version:
    """Publishes the tables as they would be had snapshot ``d`` never been loaded, later loads included.

    The remaining snapshots are read from ``raw`` once and put onto the store's first tables all together,
    not load by load. Neighbourhoods keep their ids and hosts their tokens; those that only ``d`` brought
    disappear. A snapshot that is not in the tables changes nothing. Only weekly loads can be taken apart
    like this, so a store that has seen other changes is refused.
    """
    chain, dates = store.lineage(), loaded_snapshots(store)
    if d not in dates:
        return chain[-1]
    foreign = {store.written_by(v) for v in chain[1:]} - {"load", "withdraw"}
    if foreign:
        raise RuntimeError(f"cannot take a snapshot out from under other changes: {sorted(foreign)}")
    dates.remove(d)
    number, first, now = store.next_number(), store.tables(chain[0]), store.tables()
    order = store.spark.createDataFrame(list(enumerate(dates)), "nth int, snapshot_date date")
    eff = effective_rows(cleaning.clean_listings(raw.where(F.col("snapshot_date").isin(dates)))).join(
        F.broadcast(order), "snapshot_date").persist()
    try:
        remember_snapshots(store, number, chain[0], eff, dates)
        latest = eff.groupBy("listing_id").agg(F.max_by(F.struct(*S.LISTING_VALUES), "nth").alias("v")).select("listing_id", "v.*")
        first_hosts = eff.groupBy("listing_id").agg(F.min_by("host_id", "nth").alias("first_host"))
        # Every load staged the rows of its snapshot, so these names and hosts were all seen.
        seen = first[S.STAGED].select("neighbourhood_name", "host_id").unionByName(eff.select("neighbourhood_name", "host_id"))
        names, hosts = seen.select("neighbourhood_name").distinct(), seen.select("host_id").distinct()

        def kept(name: str, key: str, values: DataFrame) -> DataFrame:
            """The first rows of a table, and those added since whose key is still seen."""
            later = now[name].join(merge.keyed(values), key, "left_semi").join(
                merge.keyed(first[name].select(key)), key, "left_anti")
            return first[name].unionByName(later)

        new = dict(zip((S.STAGED, S.NEIGHBOURHOODS, S.REAL_HOSTS), in_parallel(
            lambda: store.write_table(number, S.STAGED, merge.upsert_replace(first[S.STAGED], latest)),
            lambda: store.write_table(number, S.NEIGHBOURHOODS, merge.extend_dimension(
                kept(S.NEIGHBOURHOODS, "neighbourhood_name", names), names)),
            lambda: store.write_table(number, S.REAL_HOSTS, merge.insert_missing(first[S.REAL_HOSTS], hosts, "host_id")))))
        tokens = kept(S.HOST_TOKENS, "host_id", hosts)
        new[S.HOST_TOKENS] = store.write_table(number, S.HOST_TOKENS, tokens.unionByName(
            persisted_new_tokens(store, tokens, new[S.REAL_HOSTS])))
        # As in a load, a listing keeps the token it was first published with.
        known = new[S.HOST_TOKENS].select(F.col("host_id").alias("first_host"), "pseudo_host_id")
        published = first[S.FACTS].select("listing_id", "pseudo_host_id")
        frozen = published.unionByName(first_hosts.join(merge.keyed(published), "listing_id", "left_anti").join(
            merge.keyed(known), "first_host").select("listing_id", "pseudo_host_id"))
        fact = merge.upsert_partial(frozen, new[S.STAGED], new[S.NEIGHBOURHOODS], new[S.HOST_TOKENS], first[S.FACTS])
        new[S.PSEUDO_HOSTS], new[S.FACTS] = in_parallel(
            lambda: store.write_table(number, S.PSEUDO_HOSTS, merge.publish_pseudonyms(first[S.PSEUDO_HOSTS], new[S.HOST_TOKENS])),
            lambda: store.write_table(number, S.FACTS, fact))
    finally:
        eff.unpersist()
    check_before_publish(new)
    return store.publish(number, chain[-1], d, "withdraw")


def without_hosts(store: TableStore, erased: DataFrame, root: str) -> TableStore:
    """A new store at ``root`` with all versions of ``store``, none of which holds a host id of ``erased``.

    The erased hosts leave the real hosts and the token map; their staged listings stay, without a host.
    Tokens, the fact and so every report stay the same. The old store is left as it is: delete its folder
    once readers use the new one. Pending tokens and CSV backups, which hold real ids, are not taken over.
    """
    clean = TableStore(store.spark, root)
    erased = erased.select("host_id").where("host_id IS NOT NULL").distinct().persist()

    def blanked(rows: DataFrame, column: str) -> DataFrame:
        marked = erased.select(F.col("host_id").alias(column), F.lit(True).alias("erased"))
        return rows.join(marked, column, "left").withColumn(
            column, F.when(F.col("erased").isNull(), F.col(column))).select(*rows.columns)

    moved: dict[str, str] = {}
    try:
        for v in store.history():
            if v.location in moved:
                continue
            place = moved[v.location] = clean.new_location(v.version)
            # What this version wrote itself; host rows it shares with earlier ones are copied with those.
            own = {name: store.read(v, name) for name in S.STORED_TABLES if v.hosts == ALL or name not in S.INSERT_ONLY_TABLES}
            own |= {name: own[name].join(erased, "host_id", "left_anti") for name in (S.REAL_HOSTS, S.HOST_TOKENS) if name in own}
            own[S.STAGED] = blanked(own[S.STAGED], "host_id")
            own[LATEST] = blanked(remembered(store, v, LATEST), "host_id")
            own[FIRST_SEEN] = blanked(remembered(store, v, FIRST_SEEN), "first_host")
            in_parallel(*[lambda name=name, rows=rows: rows.write.mode("overwrite").parquet(table_path(place, name))
                          for name, rows in own.items()])
        published = [v.name for v in store.history() if v.hosts == ADDED]
        for name in S.INSERT_ONLY_TABLES if published else ():
            rows = store.added_rows(name).where(F.col("added_in").isin(published))
            if name != S.PSEUDO_HOSTS:
                rows = rows.join(erased, "host_id", "left_anti")
            rows.write.mode("overwrite").partitionBy("added_in").parquet(clean.added_path(name))
    finally:
        erased.unpersist()
    clean.publish_all([replace(v, location=moved[v.location]) for v in store.history()])
    return clean
