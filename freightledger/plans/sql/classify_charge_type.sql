-- Line type, credit flag and charge type per visible raw row.
SELECT bronze_row_id, line_type, is_credit, charge_type FROM curated
