-- The spend lines with their household key, monthly value and category.
SELECT *,
       struct_pack(fsu_serial_no, sector, state, nss_region, district, stratum, sub_stratum, panel,
                   sub_sample, fod_sub_region, sample_su_no, sample_sub_division_no,
                   second_stage_stratum_no, sample_hhld_no) AS household,
       nullif(regexp_extract(section, '^ *([0-9]{1,9}) *(\.|$)', 1), '')::INT AS section_major,
       coalesce(section_major IN (13, 14) OR item_code IN (409, 419, 899), false) AS is_annual,
       CASE WHEN is_annual THEN value_in_rs / 12 ELSE value_in_rs END AS monthly_value,
       CASE WHEN item_code IN (409, 419) THEN 'Education & Institutional Medical'
            WHEN section_major IN (5, 6, 7) THEN 'Food, Beverages & Tobacco'
            WHEN section_major = 8 THEN 'Fuel & Light'
            WHEN section_major = 9 THEN 'Household Consumables & Toiletries'
            WHEN section_major = 10 THEN 'Misc. Goods, Services & Medical (Non-Hosp.)'
            WHEN section_major = 11 THEN 'Conveyance, Services, Entertainment & Rent'
            WHEN section_major = 12 THEN 'Pan, Tobacco & Intoxicants'
            WHEN section_major IN (13, 14) THEN 'Durable Goods'
       END AS category
FROM level14_spend
