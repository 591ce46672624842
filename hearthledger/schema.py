"""Keys, table names and schemas for the input and output tables of the analysis."""

from collections.abc import Mapping

# Composite household key, in the column order used by every level. Comparisons are null-safe.
KEY_TYPES = {
    "fsu_serial_no": "bigint",
    "sector": "int",
    "state": "bigint",
    "nss_region": "int",
    "district": "int",
    "stratum": "int",
    "sub_stratum": "int",
    "panel": "int",
    "sub_sample": "int",
    "fod_sub_region": "int",
    "sample_su_no": "int",
    "sample_sub_division_no": "int",
    "second_stage_stratum_no": "int",
    "sample_hhld_no": "bigint",
}
KEY = tuple(KEY_TYPES)
OPTIONAL_KEY_PARTS = ("sample_su_no", "sample_sub_division_no")

# Intended to uniquely identify a household, but a few households share the same value.
SHORT_KEY = ("fsu_serial_no", "second_stage_stratum_no", "sample_hhld_no")

# Identifies a single spend line item of a household.
LINE_KEY = (*KEY, "questionnaire_no", "item_code")

# Grouping columns used by most reports.
SEGMENT = ("sector", "mpce_quintile")

# A survey is delivered as fifteen flat layouts, called levels.
LEVELS = range(1, 16)
HOUSEHOLDS = 1
PERSONS = 2
PROFILES = 3
FOOD = 5
DURABLES = 13
SPEND = 14
VISITS = 15

LEVEL_TABLES = {
    HOUSEHOLDS: "level01_households",
    PERSONS: "level02_persons",
    PROFILES: "level03_profiles",
    FOOD: "level05_food",
    DURABLES: "level13_durables",
    SPEND: "level14_spend",
    VISITS: "level15_visits",
}

# Columns that, together with the household key, define each level's grain.
LEVEL_GRAINS = {
    HOUSEHOLDS: (),
    PERSONS: ("person_srl_no",),
    PROFILES: (),
    FOOD: ("item_code",),
    DURABLES: ("item_code",),
    SPEND: ("questionnaire_no", "item_code"),
    VISITS: ("questionnaire_no",),
}


def level_table(level: int) -> str:
    """Return the table name for a level."""
    return LEVEL_TABLES.get(level, f"level{level:02d}")


# Level-specific columns, positioned between the common identifiers and the multiplier.
LEVEL_PAYLOADS = {
    1: "survey_code int, reason_for_substitution_code int",
    2: """
        person_srl_no int, relation_to_head_code string, gender string, age_in_years int,
        marital_status_code string, education_level_code string, years_of_education int,
        used_internet string, days_away int, meals_per_day int, meals_from_school int,
        meals_from_employer int, meals_from_others int, meals_on_payment int, meals_at_home int,
        revisit_status string, original_member string""",
    3: """
        hh_size_for_fdq int, economically_active string, occupation_code string,
        industry_code string, main_income_activity string, self_employment_branch string,
        regular_wage_branch string, casual_labour_branch string, household_type string,
        religion string, social_group string, owns_land string, type_of_land_owned string,
        land_area_acres double, has_dwelling string, type_of_dwelling_unit string,
        wall_material string, roof_material string, floor_material string,
        cooking_energy string, lighting_energy string, drinking_water_source string,
        water_trip_minutes int, latrine_access string, latrine_type string,
        ration_card_type string, local_rent_known string, welfare_benefit string,
        any_child_death string, child_deaths int""",
    4: """
        used_ration_card string, ration_rice string, ration_wheat string,
        ration_coarse_grain string, ration_sugar string, ration_pulses string,
        ration_edible_oil string, ration_other_food string, online_groceries string,
        online_milk string, online_vegetables string, online_fresh_fruits string,
        online_dry_fruits string, online_egg_fish_meat string, online_served_food string,
        online_packed_food string, online_other_food string, ceremony_held string,
        guest_meals int""",
    5: """
        item_code int, home_produce_quantity double, home_produce_value_rs double,
        total_consumption_quantity double, total_consumption_value_rs double, source string""",
    6: """
        item_code int, total_consumption_quantity double, total_consumption_value_rs double,
        source string""",
    7: """
        ration_kerosene string, gas_subsidy string, subsidised_cylinders int,
        free_electricity string, attends_education string, pupils_public int,
        pupils_private int, free_textbooks string, free_textbooks_count int,
        free_stationery string, free_stationery_count int, free_school_bags string,
        free_school_bags_count int, free_other string, free_other_count int, fee_waiver string,
        fee_waiver_members int, health_scheme string, health_scheme_members int,
        hospital_case string, hospital_benefit string, hospital_benefit_members int,
        hospital_benefit_rs double, online_fuel_light string, online_toiletries string,
        online_education string, online_medicine string, online_services string,
        has_internet string""",
    8: """
        item_code int, home_produce_quantity double, home_produce_value_rs double,
        total_consumption_quantity double, total_consumption_value_rs double, source string""",
    9: "item_code int, value_rs double",
    10: """
        item_code int, home_produce_quantity double, home_produce_value_rs double,
        total_consumption_quantity double, total_consumption_value_rs double, source string""",
    11: """
        online_clothing string, online_footwear string, online_furniture string,
        online_mobile string, online_personal_goods string, online_recreation string,
        online_appliances string, online_crockery string, online_sports_goods string,
        online_medical_equipment string, online_bedding string, free_laptop string,
        free_laptop_count int, free_tablet string, free_tablet_count int, free_mobile string,
        free_mobile_count int, free_bicycle string, free_bicycle_count int,
        free_motorcycle string, free_motorcycle_count int, free_clothing string,
        free_clothing_count int, free_footwear string, free_footwear_count int,
        free_other string, free_other_count int, has_television string, has_radio string,
        has_laptop string, has_mobile string, has_bicycle string, has_motorcycle string,
        has_car string, has_truck string, has_animal_cart string, has_refrigerator string,
        has_washing_machine string, has_air_cooler string, television_service string""",
    12: "item_code int, quantity double, value_rs double",
    13: """
        item_code int, first_hand_purchase_number int, whether_purchased_on_hire string,
        first_hand_purchase_value_rs double, repair_cost_rs double,
        second_hand_purchase_number int, second_hand_purchase_value_rs double,
        total_expenditure_rs double""",
    14: "section string, item_code int, value_in_rs double",
    15: """
        section string, interview_minutes int, usual_monthly_spend_rs double,
        online_spend_rs double, informant_code int, response_code int, household_size int""",
}


def payload_types(level: int) -> dict[str, str]:
    """Return the names and types of the level-specific columns."""
    return dict(column.split() for column in LEVEL_PAYLOADS[level].split(","))


def level_types(level: int) -> dict[str, str]:
    """Return a level's column types in order: common identifiers, payload, then multiplier."""
    return {
        "survey_name": "string",
        "year": "string",
        **KEY_TYPES,
        "questionnaire_no": "string",
        "level": "int",
        **payload_types(level),
        "multiplier": "bigint",
    }


SPEND_TYPES = level_types(SPEND)

TABLE_TYPES = {
    **{name: level_types(level) for level, name in LEVEL_TABLES.items()},
    "visit_log": {
        "survey_name": "string",
        "year": "string",
        **KEY_TYPES,
        "questionnaire_no": "string",
        "visited_at": "timestamp_ltz",
    },
    "spend_revisions": {
        "revision_id": "bigint",
        "change_type": "string",
        "edited_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
        **SPEND_TYPES,
        "remark": "string",
    },
    "survey_files": {
        "file_id": "bigint",
        "file_name": "string",
        "header_text": "string",
    },
    "survey_lines": {"line_id": "bigint", "file_id": "bigint", "line_text": "string"},
    "level_layouts": {
        "level": "int",
        "column_no": "int",
        "column_name": "string",
        "data_type": "string",
        "is_required": "boolean",
    },
    "state_names": {"state": "bigint", "state_name": "string"},
}

# Exports are loaded by position, so the order of these columns is part of the format.
MASTER_TYPES = {
    **KEY_TYPES,
    "multiplier": "bigint",
    "e2": "double",
    "e3": "double",
    "e1": "double",
    "p2": "double",
    "p3": "double",
    "household_size": "double",
    "total_monthly_expenditure": "double",
    "final_weight": "double",
    "mpce": "double",
}
HOUSEHOLD_MART_TYPES = {
    **MASTER_TYPES,
    "winsor_scale_factor": "double",
    "mpce_quintile": "int",
}
CATEGORY_MART_TYPES = {
    **KEY_TYPES,
    "category": "string",
    "category_spend": "double",
    "mpce_quintile": "int",
    "final_weight": "double",
    "winsor_scale_factor": "double",
}


def quote_identifier(name: str) -> str:
    """Quote a column name for SQL, since category names contain dots, commas and brackets."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{quote_identifier(name)} {dtype}" for name, dtype in column_types.items()
    )
