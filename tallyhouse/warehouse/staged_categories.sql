-- Cleaned ERP categories.
SELECT
    CASE WHEN id NOT IN ${null_tokens} THEN id END AS id,
    CASE WHEN cat NOT IN ${null_tokens} THEN cat END AS cat,
    CASE WHEN subcat NOT IN ${null_tokens} THEN subcat END AS subcat,
    CASE WHEN maintenance = 'Yes' THEN 'true'
        WHEN maintenance = 'No' THEN 'false'
        WHEN maintenance NOT IN ${null_tokens} THEN maintenance END AS maintenance
FROM px_cat_g1v2
