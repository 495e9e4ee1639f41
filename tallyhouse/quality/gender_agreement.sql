SELECT
    cst_gndr AS crm_gender, gen AS erp_gender, count(*) AS pair_count,
    CASE WHEN cst_gndr IN ('M', 'F') AND gen IN ('M', 'F')
        THEN if(cst_gndr = gen, 'agree', 'conflict')
        WHEN cst_gndr IN ('M', 'F') THEN 'crm_only'
        WHEN gen IN ('M', 'F') THEN 'erp_only'
        ELSE 'unknown' END AS verdict
FROM ${staged_customers} crm JOIN ${staged_demographics} erp ON cst_key = replace(cid, 'NASA', '')
GROUP BY cst_gndr, gen
