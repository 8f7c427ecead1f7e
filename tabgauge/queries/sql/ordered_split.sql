SELECT specimen_id, row_number() OVER (ORDER BY measured_at NULLS LAST, specimen_id) AS row_no,
       if(row_no <= floor(count(*) OVER () * 0.7::DOUBLE), 'reference', 'current') AS side
FROM specimens
