SELECT shipment_mode AS shipment_mode_name, round(sum(net), 2)::DOUBLE AS net_revenue FROM sold_lines GROUP BY ALL
