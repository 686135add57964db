SELECT program_isn, program_id, award_type, eff_term, program_name
FROM programs WHERE trim(eff_term) <> '' AND trim(end_term) = ''
