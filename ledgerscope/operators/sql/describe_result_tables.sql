{{result_tables}}
