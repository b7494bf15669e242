-- uses: dim_patient, latest_labs
SELECT
    patient_token, gender_identity, hrt_category, hrt_regimen, state, age_band, start_date,
    tenure_months, subscription_status, plan_type, mrr, is_active,
    e.result_value AS latest_estradiol_value, e.unit AS estradiol_unit, e.flag AS estradiol_flag,
    t.result_value AS latest_testosterone_value, t.unit AS testosterone_unit,
    t.flag AS testosterone_flag,
    k.result_value AS latest_potassium_value, k.flag AS potassium_flag,
    latest_lab_date,
    (latest_lab_date >= DATE '2024-10-02') IS NOT TRUE AS labs_overdue_90d,
    (e.flag = 'Normal' AND t.flag = 'Normal' AND k.flag = 'Normal') IS FALSE AS has_out_of_range_lab
FROM dim_patient
LEFT JOIN (FROM latest_labs WHERE test_name = 'Estradiol') AS e USING (patient_id_raw)
LEFT JOIN (FROM latest_labs WHERE test_name = 'Testosterone') AS t USING (patient_id_raw)
LEFT JOIN (FROM latest_labs WHERE test_name = 'Potassium') AS k USING (patient_id_raw)
LEFT JOIN (SELECT patient_id_raw, max(lab_date) AS latest_lab_date FROM latest_labs GROUP BY ALL)
    USING (patient_id_raw)
