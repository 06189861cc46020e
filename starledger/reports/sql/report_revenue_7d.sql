SELECT round(coalesce(sum(net), 0), 2)::DOUBLE AS net_revenue FROM sold_lines WHERE dated >= DATE '2026-06-12'
