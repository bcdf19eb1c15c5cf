"""The assistant's answers to all requests in one batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.octree import POINT_KEY, nearest_points
from tessera.operators.providers import DEFAULT_K, DEFAULT_KM
from tessera.operators.requests import SPECIALTIES, search_points, triage_requests

# What the assistant says in these words exactly when it cannot tell who is asking.
NO_ACCESS = (
    "Desculpe, não consigo acessar suas informações no momento. "
    "Por favor, tente novamente mais tarde ou entre em contato com nosso suporte."
)
NOT_A_MEMBER = "Não encontrei o seu cadastro no plano de saúde. Confira o documento informado, por favor."
NO_LOCATION = "Não é possível buscar médicos sem uma localização. Atualize o seu endereço no cadastro, por favor."
WHICH_SPECIALTY = f"Qual especialidade você procura? Posso buscar: {', '.join(SPECIALTIES[:-1])} ou {SPECIALTIES[-1]}."
NONE_FOUND = "Não encontrei nenhum médico dessa especialidade que atenda o seu plano perto de você."
FOUND = "Estes são os médicos mais próximos que atendem o seu plano:"

_OFFERED = ("rank", "doctor_id", "name", "specialty", "address", "district", "distance_km")


def _line(doctor: Column) -> Column:
    km = F.translate(F.format_string("%.1f", doctor.distance_km), ".", ",")
    return F.concat(F.lit("\n"), doctor["rank"].cast("string"), F.lit(". "), doctor["name"], F.lit(", "), doctor.address, F.lit(" ("), km, F.lit(" km)"))


def _reply(status: Column, doctors: Column) -> Column:
    offer = F.when(F.size(doctors) == 0, NONE_FOUND).otherwise(F.concat(F.lit(FOUND), F.array_join(F.transform(doctors, _line), "")))
    said = F.when(status == "invalid_id", NO_ACCESS).when(status == "unknown_member", NOT_A_MEMBER)
    return said.when(status == "no_location", NO_LOCATION).when(status == "ask_specialty", WHICH_SPECIALTY).otherwise(offer)


def assistant_answers(
    requests: DataFrame, patients: DataFrame, places: DataFrame, doctors: DataFrame, km: float = DEFAULT_KM, k: int = DEFAULT_K
) -> DataFrame:
    """For every request its status, the member's name, the ``doctors`` to offer and a
    ``reply`` in Portuguese. No column is made from a tax id.

    Doctors are null unless the request is ready for search. They are searched and
    listed once per point of search, and the lists, not their rows, meet the requests."""
    judged = triage_requests(requests, patients, places, ("m_name",))
    points = search_points(judged).distinct()
    found = nearest_points(points, doctors, km, k).join(doctors.select("doctor_id", "name", "specialty", "address", "district"), "doctor_id")
    lists = found.groupBy(*POINT_KEY).agg(F.array_sort(F.collect_list(F.struct(*_OFFERED))).alias("found"))
    ready = F.col("status") == "ready"
    same = [F.col("latitude") == F.col("s_lat"), F.col("longitude") == F.col("s_lon"), F.col("plan") == F.col("s_plan"), F.upper("specialty") == F.col("s_spec")]
    answered = judged.join(lists, same, "left").withColumn("doctors", F.when(ready, F.coalesce("found", F.array().cast(lists.schema["found"].dataType))))
    known = ~F.col("status").isin("invalid_id", "unknown_member")
    return answered.select(
        "request_id", "status", F.when(known, F.col("m_name")).alias("member_name"), _reply(F.col("status"), F.col("doctors")).alias("reply"), "doctors"
    )
