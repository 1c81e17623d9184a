"""Small invented staging feeds with odd rows, written where a job can read them."""

from __future__ import annotations

import datetime as dt
import random

from civiclake.sources.schemas import SCHEMAS

MEASURE_TEXT = ["0", "2.4", "2.40", "-9999", "-0.2", "ND", "", "NaN", None, "1,5", "0.6", "12"]


def rain_gauge_rows(seed: int = 1, days: int = 5, start: dt.date = dt.date(2024, 1, 29)) -> list[tuple]:
    """15-minute gauge rows: repeats, late and conflicting re-deliveries, '.0' ids, NULL times."""
    rng = random.Random(seed)
    out = []
    for k in range(days * 12):
        day = start + dt.timedelta(days=k // 12)
        t = dt.datetime.combine(day, dt.time(rng.choice([0, 6, 12, 23]), rng.choice([0, 15, 30, 45])))
        station = rng.choice(["1", "1.0", "2", "7 ", "12.0"])
        text = t.strftime("%Y-%m-%d %H:%M:%S") if rng.random() > 0.05 else None
        delivered = day + dt.timedelta(days=rng.choice([0, 0, 0, 1, 2]))
        row = [station, text] + [rng.choice(MEASURE_TEXT) for _ in range(5)] + [delivered.year, delivered.month, delivered.day]
        out.append(tuple(row))
        if rng.random() < 0.2:
            out.append(tuple(row))
    return out


def incident_rows(seed: int = 2, start: dt.date = dt.date(2024, 1, 28)) -> list[tuple]:
    """Incident versions over a month boundary, with ties, repeats and odd procedure ids."""
    rng = random.Random(seed)
    out = []
    for e in range(12):
        first = start + dt.timedelta(days=rng.randint(0, 6))
        for v in range(rng.randint(1, 4)):
            day = first + dt.timedelta(days=rng.choice([0, 0, 1, 3]) * v)
            created = dt.datetime.combine(day, dt.time(rng.randint(0, 23), rng.choice([0, 30])))
            stamp = created.strftime("%Y-%m-%d %H:%M:%S.000001") if rng.random() > 0.2 else created.strftime("%Y-%m-%dT%H:%M:%S")
            row = (
                str(100 + e), rng.choice(["5", "5.0", "005", None, "sem pop", "12"]), rng.choice(["Alagamento", "QUEDA"]),
                "Centro", rng.choice(["2024-01-28 10:00:00", "2024-01-28T07:00:00-03:00", ""]), None,
                "CURTO", rng.choice(["Via", None]), "ALTO", rng.choice(["-22.9", "0", None]), "-43.2",
                rng.choice(["ABERTO", "FECHADO", "Fechado "]), "PRIMARIO", stamp, day.isoformat(),
            )
            out.append(row)
            if rng.random() < 0.15:
                out.append(row)
                out.append(row[:2] + ("other title",) + row[3:])  # tie on created_at
    return out


def activity_rows(seed: int = 3, start: dt.date = dt.date(2024, 1, 28)) -> list[tuple]:
    """Agency activity versions: several agencies per incident, changing descriptions, decomposed text."""
    rng = random.Random(seed)
    out = []
    for e in range(8):
        for _a in range(rng.randint(1, 3)):
            sigla = rng.choice(["COMLURB", "CET-RIO", None])
            for v in range(rng.randint(1, 3)):
                day = start + dt.timedelta(days=rng.randint(0, 6) + 3 * v)
                created = dt.datetime.combine(day, dt.time(rng.randint(0, 23))).strftime("%Y-%m-%d %H:%M:%S.%f")
                desc = rng.choice(["Remoção de árvore", "Remoção de árvore", "Limpeza ", None])  # made up for the test
                out.append(
                    (str(100 + e), sigla, "2024-01-28 10:00:00", None, None, desc,
                     rng.choice(["Não iniciado", "Concluído"]), created, day.isoformat())
                )
    return out


def write_feed(spark, root: str, name: str, data: list[tuple]) -> None:
    spark.createDataFrame(data, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
