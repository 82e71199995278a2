SELECT supplier_id,
       coalesce(nullif(s.home_page, ''), concat(
           'http://www.',
           if(company_name = '', 'supplier' || supplier_id,
              left(replace(regexp_replace(lower(company_name), '[ .]', '', 'g'), '&', 'and'), 15)),
           '.',
           ['company', 'business', 'corp', 'enterprise', 'trading', 'suppliers',
            'wholesale'][(supplier_id % 7 + 7) % 7 + 1],
           '.example')) AS home_page,
       coalesce(s.home_page, '') = '' AS is_generated
FROM suppliers s
