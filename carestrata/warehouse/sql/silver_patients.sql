SELECT
    sha256(patient_id) AS patient_token,
    * RENAME (patient_id AS patient_id_raw),
    2024 - year(birth_date) AS age_years,
    CASE
        WHEN contains(hrt_regimen, 'Estradiol') THEN 'Feminising HRT'
        WHEN contains(hrt_regimen, 'Testosterone') THEN 'Masculinising HRT'
        ELSE 'No HRT / Other'
    END AS hrt_category
FROM patients
WHERE patient_id IS NOT NULL AND start_date IS NOT NULL
