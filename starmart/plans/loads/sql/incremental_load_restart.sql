SELECT table_name, record_id, batch_no, record_date FROM final_staging WHERE batch_no > 0
