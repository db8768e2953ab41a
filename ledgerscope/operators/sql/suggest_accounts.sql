WITH uploaded AS ({{uploaded_lines}}), used AS ({{used_accounts:uploaded}})
{{suggestions:used}}
