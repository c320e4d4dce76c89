"""Declared schemas of the raw tables, as DDL strings.

Reading with a declared schema avoids schema inference on large folders and
keeps text exports castable back to the same types.
"""

SCHEMAS = {
    "haul_cycles": (
        "id bigint, id_cargadescarga bigint, id_palas bigint, id_equipo bigint, id_descarga "
        "bigint, id_factor bigint, id_trabajador bigint, id_palanext bigint, id_mezcla bigint, "
        "id_crewcarga bigint, id_crewdescarga bigint, id_turnocarga bigint, id_turnodescarga "
        "bigint, tonelaje bigint, tonelajevvanterior bigint, tiem_llegada timestamp, "
        "tiem_esperando timestamp, tiem_cuadra timestamp, tiem_cuadrado timestamp, tiem_carga "
        "timestamp, tiem_acarreo timestamp, tiem_cola timestamp, tiem_retro timestamp, tiem_listo "
        "timestamp, tiem_descarga timestamp, tiem_viajando timestamp, tonelajevims double, "
        "tonelajevimsretain double, tonelajevvposterior double, efhcargado double, efhvacio "
        "double, distrealcargado double, distrealvacio double, coorxdesc double, coorydesc "
        "double, coorzdesc double, coorzniveldescarga double, tipodescargaidentifier double, "
        "velocidadvimscargado double, velocidadvimsvacio double, velocidadgpscargado double, "
        "velocidadgpsvacio double, nivelcombuscargado double, nivelcombusdescargado double, "
        "volumen double, efh_factor_loaded double, efh_factor_empty double, yn_estado boolean, "
        "yn_operador boolean, aplicafactor_vol boolean, dumpreal string, loadreal string, "
        "tiem_elimin timestamp"
    ),
    "shovel_loads": (
        "id bigint, id_palas bigint, id_equipo bigint, id_locacion bigint, id_poligono bigint, "
        "id_trabajador bigint, id_crew bigint, cola bigint, isspot boolean, bool_estado boolean, "
        "bool_equipo_next boolean, tiem_elimin timestamp"
    ),
    "pass_sensors": (
        "id bigint, id_palas bigint, id_cargadescarga bigint, coord_x array<double>, coord_y "
        "array<double>, coord_z array<double>, angulo_giro array<double>, tonelaje array<double>, "
        "duracion_excavacion array<double>, angulo_giro_promedio double, has_block boolean, "
        "tiem_elimin timestamp"
    ),
    "equipment_states": (
        "id bigint, id_estados bigint, id_equipo bigint, id_detal_estado bigint, tiempo_inicio "
        "timestamp, tiempo_estimado bigint, idenestado bigint, tipoubicacionsupervisor string, "
        "tiem_elimin timestamp"
    ),
    "equipment": (
        "id bigint, id_flota bigint, nombre string, isflota boolean, ishp boolean, capacidad_vol "
        "double, capacidad_pes double, capacidadtanque bigint, pesobruto double, ancho bigint, "
        "largo bigint, numeroejes bigint, radiohexagonocuchara bigint, radiohexagonoequipo "
        "bigint, anho bigint, fcorrec_efhod double, fcorrec_efhdo double, tipoespecial string, "
        "tiem_elimin timestamp"
    ),
    "state_catalog": (
        "id bigint, id_detal_estado bigint, id_tipo_estad bigint, nombre string"
    ),
    "shifts": (
        "id bigint, id_turnos bigint, nombre string, horaini bigint, horafin bigint, tiem_elimin "
        "timestamp"
    ),
    "road_nodes": (
        "id bigint, idzona bigint, nombre_nodo string, loc_carga boolean, loc_descarga boolean, "
        "tiem_elimin timestamp"
    ),
    "dump_sites": (
        "id bigint, id_tajo bigint, id_nodo bigint, nivel bigint, nombre string"
    ),
    "load_sites": (
        "id bigint, id_nodo bigint, nivel double, radio double, nombre string, poligono_ids "
        "array<bigint>"
    ),
    "dig_blocks": (
        "id bigint, id_zona bigint, id_material bigint, nivel double, densidad double, "
        "tonelaje_inicial double, nombre string, ley_in array<double>"
    ),
    "tonnage_factors": (
        "id bigint, id_zona bigint, factor bigint"
    ),
}


def columns(table: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a table's declared schema."""
    pairs = []
    depth, cur = 0, ""
    for ch in SCHEMAS[table] + ",":
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        if ch == "," and depth == 0:
            name, typ = cur.strip().split(" ", 1)
            pairs.append((name, typ))
            cur = ""
        else:
            cur += ch
    return pairs
